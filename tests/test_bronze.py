"""Bronze loading checked against a plain-Python model, plus the incremental scenario."""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.plans.bronze import BronzeTable
from shelfwise.sources.tables import read_table, shared_folder

import landing_model as model


def _bronze_key(row, columns):
    rescued = row["_rescued_data"]
    rescued = None if rescued is None else json.dumps(json.loads(rescued), sort_keys=True)
    return tuple(row[c] for c in columns) + (rescued, row["source_file"])


def _model_key(values, rescued, path, columns):
    return tuple(values[c] for c in columns) + (model.rescued_json(rescued), path)


@pytest.mark.parametrize("folder_name", ["sf0001", "odd"])
@pytest.mark.parametrize("latest", [False, True])
def test_load_matches_python_model(spark, request, folder_name, latest):
    folder = request.getfixturevalue(folder_name)
    lines = [r.asDict() for r in read_table(spark, folder, "landing_lines").collect()]
    order, rows = model.load(lines, latest=latest)
    bronze = (jobs.bronze_transactions_reload if latest else jobs.bronze_transactions)(spark, folder)
    columns = [c for c in bronze.columns if c not in ("_rescued_data", "ingestion_timestamp", "source_file")]
    assert columns == order
    types = dict(bronze.dtypes)
    for c, t in model.EXPECTED_TYPES.items():
        assert types[c] == t, (c, types[c])
    got = Counter(_bronze_key(r, columns) for r in bronze.collect())
    want = Counter(_model_key(v, resc, p, columns) for v, resc, p, _, _ in rows)
    assert got == want
    assert bronze.select("ingestion_timestamp").distinct().count() == 1


def test_reports_agree_with_model(spark, sf0001):
    lines = [r.asDict() for r in read_table(spark, sf0001, "landing_lines").collect()]
    order, rows = model.load(lines)
    audit = jobs.ingest_audit(spark, sf0001).first()
    ids = [v["transaction_id"] for v, *_ in rows]
    assert audit["total_records"] == len(rows)
    assert audit["unique_transactions"] == len({i for i in ids if i is not None})
    approx = jobs.ingest_audit_approx(spark, sf0001).first()
    assert abs(approx["approx_unique_transactions"] - audit["unique_transactions"]) <= 0.05 * audit["unique_transactions"]

    cells = {(r["source_file"], r["line_no"], r["column_name"]): r["raw_value"] for r in jobs.rescued_cells(spark, sf0001).collect()}
    want = {(p, n, c): raw for v, resc, p, _, n in rows if resc for c, raw in resc.items()}
    assert cells == want

    counts = Counter(i for i in ids if i is not None)
    dups = {r["transaction_id"]: r for r in jobs.transaction_duplicates(spark, sf0001).collect()}
    assert set(dups) == {i for i, n in counts.items() if n > 1}
    for i, r in dups.items():
        copies = [(v, p) for v, _, p, _, _ in rows if v["transaction_id"] == i]
        assert r["copies"] == len(copies)
        assert r["files"] == len({p for _, p in copies})
        assert r["conflicting"] == (len({tuple(v[c] for c in order) for v, _ in copies}) > 1)

    schema = jobs.transaction_schema(spark, sf0001).collect()
    assert [r["column_name"] for r in schema] == order
    assert [r["position"] for r in schema] == list(range(1, len(order) + 1))


def test_deduplicated_keeps_latest_landed_copy(spark, sf0001):
    lines = [r.asDict() for r in read_table(spark, sf0001, "landing_lines").collect()]
    order, rows = model.load(lines, latest=True)
    best = {}
    for v, _, p, landed, n in rows:
        i = v["transaction_id"]
        if i is None:
            continue
        if i not in best or (landed, p, n) > best[i][0]:
            best[i] = ((landed, p, n), tuple(v[c] for c in order) + (p,))
    got = {r["transaction_id"]: tuple(r) for r in jobs.transactions_deduplicated(spark, sf0001).collect()}
    assert got == {i: b[1] for i, b in best.items()}


def test_load_log_and_file_headers(spark, sf0001):
    lines = [r.asDict() for r in read_table(spark, sf0001, "landing_lines").collect()]
    files = model.versions(lines)
    headers = jobs.landing_file_headers(spark, sf0001).collect()
    assert len(headers) == len(files)
    for r in headers:
        body = files[(r["file_path"], r["landed_at"])]
        assert r["header"] == body[0]
        assert r["data_lines"] == sum(1 for x in body[1:] if x != "")
        assert r["header_columns"] == len(body[0].split(","))
        landings = sorted(landed for p, landed in files if p == r["file_path"])
        assert r["version"] == landings.index(r["landed_at"]) + 1
        assert r["latest"] == (r["landed_at"] == landings[-1])
    log = jobs.transaction_load_log(spark, sf0001).collect()
    _, rows = model.load(lines)
    assert sum(r["rows_loaded"] for r in log) == len(rows)
    for r in log:
        landings = sorted(landed for p, landed in files if p == r["file_path"])
        assert r["landed_at"] == landings[0]
        assert r["run_date"] == landings[0].date()
        assert r["ignored_versions"] == len(landings) - 1


HEADER_A = "transaction_id,store_id,amount,transaction_ts"
HEADER_B = "transaction_ts,amount,store_id,transaction_id"
HEADER_C = "transaction_id,store_id,amount,transaction_ts,channel"


def _lines(spark, files):
    rows = []
    for path, landed, body in files:
        for i, line in enumerate(body, start=1):
            rows.append((path, landed, i, line))
    return spark.createDataFrame(rows, "file_path string, landed_at timestamp, line_no int, line string")


def _t(day, hour=2):
    return dt.datetime(2024, 1, day, hour, 0, 0)


def test_incremental_scenario(spark):
    table = BronzeTable(spark, f"{shared_folder(spark, 'test_scenario')}/bronze")
    f1 = ("a/1.csv", _t(2), [HEADER_A, "1,S1,10.5,2024-01-01 10:00:00", "2,S1,3,2024-01-01 11:00:00", ""])
    assert table.load(_lines(spark, [f1])).rows == 2
    first = table.read().collect()
    assert len(first) == 2 and {r["source_file"] for r in first} == {"a/1.csv"}

    assert table.load(_lines(spark, [f1])) is None
    assert table.read().count() == 2

    f2 = ("a/2.csv", _t(3), [HEADER_B, "2024-01-02 09:00:00,7.25,S2,3"])
    table.load(_lines(spark, [f1, f2]))
    row = table.read().where("transaction_id = 3").first()
    assert (row["store_id"], row["amount"]) == ("S2", 7.25)

    # The last cell is a deliberately bad amount, made up for the test.
    good = [f"{i},S3,{i}.5,2024-01-03 08:00:00,store" for i in range(5, 14)]
    f3 = ("a/3.csv", _t(4), [HEADER_C, '4,S3,oops,2024-01-03 08:00:00,"web, app"', *good])
    table.load(_lines(spark, [f1, f2, f3]))
    bronze = table.read()
    assert bronze.columns[:5] == ["transaction_id", "store_id", "amount", "transaction_ts", "channel"]
    r4 = bronze.where("transaction_id = 4").first()
    assert r4["amount"] is None and json.loads(r4["_rescued_data"]) == {"amount": "oops"}
    assert r4["channel"] == "web, app"
    assert bronze.where("transaction_id = 1").first()["channel"] is None
    assert dict(bronze.dtypes)["amount"] == "double"

    f1b = ("a/1.csv", _t(5), [HEADER_A, "1,S1,99.0,2024-01-01 10:00:00"])
    assert table.load(_lines(spark, [f1, f2, f3, f1b])) is None
    assert table.read().where("transaction_id = 1").first()["amount"] == 10.5
    assert dict(table.read().dtypes)["amount"] == "double"
    before = table.read().select("ingestion_timestamp").distinct().count()
    assert before == 3

    table.reload(_lines(spark, [f1, f2, f3, f1b]))
    reloaded = table.read()
    assert reloaded.count() == 12
    assert reloaded.where("transaction_id = 1").first()["amount"] == 99.0
    assert reloaded.select("ingestion_timestamp").distinct().count() == 1
    assert table.load(_lines(spark, [f1, f2, f3, f1b])) is None


def test_run_stopped_before_commit_is_redone_once(spark, monkeypatch):
    table = BronzeTable(spark, f"{shared_folder(spark, 'test_crash')}/bronze")
    f1 = ("b/1.csv", _t(2), [HEADER_A, "1,S1,1.0,2024-01-01 10:00:00"])
    f2 = ("b/2.csv", _t(3), [HEADER_A, "2,S1,2.0,2024-01-02 10:00:00"])
    table.load(_lines(spark, [f1]))

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(table, "_commit", stop)
        with pytest.raises(RuntimeError):
            table.load(_lines(spark, [f1, f2]))
    assert table.read().count() == 1
    table.load(_lines(spark, [f1, f2]))
    assert sorted(r["transaction_id"] for r in table.read().collect()) == [1, 2]


def test_mostly_unparsable_column_stays_text(spark):
    table = BronzeTable(spark, f"{shared_folder(spark, 'test_infer')}/bronze")
    body = [HEADER_A, "1,S1,n/a,2024-01-01 10:00:00", "2,S1,none,2024-01-01 10:00:00", "3,S1,4.5,2024-01-01 10:00:00"]
    table.load(_lines(spark, [("c/1.csv", _t(2), body)]))
    bronze = table.read()
    assert dict(bronze.dtypes)["amount"] == "string"
    assert sorted(r["amount"] for r in bronze.collect()) == ["4.5", "n/a", "none"]
    assert bronze.where("_rescued_data IS NOT NULL").count() == 0


def test_shuffle_join_path_gives_the_same_rows(spark, sf0001):
    lines = read_table(spark, sf0001, "landing_lines")
    by_broadcast = BronzeTable(spark, f"{shared_folder(spark, 'test_bc')}/bronze")
    by_shuffle = BronzeTable(spark, f"{shared_folder(spark, 'test_sj')}/bronze")
    by_broadcast.load(lines)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        by_shuffle.load(lines)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    a = by_broadcast.read().drop("ingestion_timestamp")
    b = by_shuffle.read().drop("ingestion_timestamp")
    assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_types_inferred_from_all_cells(spark, sf0001):
    table = BronzeTable(spark, f"{shared_folder(spark, 'test_few')}/bronze")
    table.load(read_table(spark, sf0001, "landing_lines"))
    types = dict(table.read().dtypes)
    for c, t in model.EXPECTED_TYPES.items():
        assert types[c] == t, (c, types[c])


def test_preview_has_ten_typed_rows(spark, sf0001):
    preview = jobs.transactions_preview(spark, sf0001)
    rows = preview.collect()
    assert len(rows) == 10
    types = dict(preview.dtypes)
    for c, t in model.EXPECTED_TYPES.items():
        assert types[c] == t, (c, types[c])
    scan = jobs.csv_batch_scan(spark, sf0001)
    lines = [r.asDict() for r in read_table(spark, sf0001, "landing_lines").collect()]
    order, _ = model.load(lines, latest=True)
    assert scan.columns == [*order, "source_file"]
    assert all(t == "string" for _, t in scan.dtypes)


def test_every_file_may_have_a_layout_of_its_own(spark):
    # Made-up files: each names one more column, at another place in its header.
    files = []
    for i in range(30):
        names, cells = ["transaction_id", "store_id"], [str(i), f"S{i}"]
        names.insert(i % 3, f"extra_{i}")
        cells.insert(i % 3, f'"x, {i}"')
        files.append((f"d/{i}.csv", _t(2 + i % 5, i % 24), [",".join(names), ",".join(cells)]))
    table = BronzeTable(spark, f"{shared_folder(spark, 'test_layouts')}/bronze", {"transaction_id": "bigint"})
    assert table.load(_lines(spark, files)).rows == 30
    rows = {r["transaction_id"]: r.asDict() for r in table.read().collect()}
    for i in range(30):
        filled = {c: v for c, v in rows[i].items() if v is not None and c not in ("ingestion_timestamp", "source_file")}
        assert filled == {"transaction_id": i, "store_id": f"S{i}", f"extra_{i}": f"x, {i}"}


def test_duplicates_compare_rows_exactly(spark):
    from shelfwise.plans.bronze_reports import bronze_duplicates

    schema = "transaction_id bigint, store_id string, amount double, notes string, _rescued_data string, ingestion_timestamp timestamp, source_file string"
    rows = [
        (1, "S1", 1.0, None, None, None, "a"), (1, "S1", 1.0, None, None, None, "b"),
        (2, "S1", None, "x", None, None, "a"), (2, "S1", 1.0, "x", None, None, "a"),
        # Same values moved between columns: an equal row hash must not hide the difference.
        (3, "x", None, None, None, None, "a"), (3, None, None, "x", None, None, "a"),
        (4, "S1", 1.0, None, '{"amount":"oops"}', None, "a"), (4, "S1", 1.0, None, None, None, "a"),
        (5, "S1", 1.0, None, None, None, "a"), (None, "S1", 1.0, None, None, None, "a"), (None, "S1", 1.0, None, None, None, "a"),
    ]
    got = {r["transaction_id"]: (r["copies"], r["files"], r["conflicting"]) for r in bronze_duplicates(spark.createDataFrame(rows, schema)).collect()}
    assert got == {1: (2, 2, False), 2: (2, 1, True), 3: (2, 1, True), 4: (2, 1, False)}


def test_files_registered_late_are_loaded_and_types_do_not_depend_on_the_first_drop(spark):
    types = {"transaction_id": "bigint", "amount": "double"}
    table = BronzeTable(spark, f"{shared_folder(spark, 'test_late')}/bronze", types)
    f1 = ("e/1.csv", _t(2), [HEADER_A, "1,S1,10,2024-01-01 10:00:00"])
    same_time = ("e/2.csv", _t(2), [HEADER_A, "2,S1,10.50,2024-01-01 10:00:00"])
    older = ("e/0.csv", _t(1), [HEADER_A, "0,S1,0.5,2024-01-01 09:00:00"])
    table.load(_lines(spark, [f1]))
    assert table.load(_lines(spark, [f1, same_time, older])).files == 2
    assert {r["transaction_id"]: r["amount"] for r in table.read().collect()} == {0: 0.5, 1: 10.0, 2: 10.5}
    assert dict(table.read().dtypes)["transaction_id"] == "bigint"


def test_reloading_an_empty_landing_area_empties_the_table(spark):
    table = BronzeTable(spark, f"{shared_folder(spark, 'test_empty')}/bronze")
    lines = _lines(spark, [("e/1.csv", _t(2), [HEADER_A, "1,S1,10,2024-01-01 10:00:00"])])
    table.load(lines)
    assert table.reload(lines.limit(0)) is None
    assert table.read().count() == 0 and table.loaded_files().count() == 0
    assert table.load(lines).files == 1 and table.read().count() == 1


@pytest.mark.parametrize("folder_name", ["sf0001", "odd"])
def test_batch_scan_text_matches_model(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    lines = [r.asDict() for r in read_table(spark, folder, "landing_lines").collect()]
    order, rows = model.scan_text(lines)
    scan = jobs.csv_batch_scan(spark, folder)
    got = Counter(tuple(r[c] for c in order) + (r["source_file"],) for r in scan.collect())
    want = Counter(tuple(v[c] for c in order) + (p,) for v, p in rows)
    assert got == want


def test_tracked_schema_types_and_first_landing(spark, sf0001):
    lines = [r.asDict() for r in read_table(spark, sf0001, "landing_lines").collect()]
    seen = model.first_seen(lines)
    for r in jobs.transaction_schema(spark, sf0001).collect():
        assert r["data_type"] == model.EXPECTED_TYPES.get(r["column_name"], "string")
        assert r["first_seen"] == seen[r["column_name"]]


def test_cells_beyond_the_double_range_are_rescued(spark):
    table = BronzeTable(spark, f"{shared_folder(spark, 'test_range')}/bronze")
    body = [HEADER_A] + [f"{i},S1,{i}.25,2024-01-01 10:00:00" for i in range(1, 12)] + ["99,S1,1e400,2024-01-01 10:00:00"]
    table.load(_lines(spark, [("f/1.csv", _t(2), body)]))
    row = table.read().where("transaction_id = 99").first()
    assert row["amount"] is None and json.loads(row["_rescued_data"]) == {"amount": "1e400"}


def test_loading_by_day_equals_one_load_after_each_day(spark, sf0001):
    lines = read_table(spark, sf0001, "landing_lines")
    # Five landing days, so that the runs one by one take little time.
    days = [r[0] for r in lines.selectExpr("date(landed_at) AS d").distinct().orderBy("d").limit(5).collect()]
    some = lines.where(F.col("landed_at") < dt.datetime.combine(days[-1], dt.time()) + dt.timedelta(days=1))
    together, single = (BronzeTable(spark, f"{shared_folder(spark, 'test_days')}/bronze", jobs.TRANSACTION_TYPES) for _ in range(2))
    together.load_by_day(some)
    for day in days:
        single.load(some, dt.datetime.combine(day, dt.time(23, 59, 59)))
    history = ["generation", "run", "files", "rows", "tracked_schema", "landed_through"]
    for of in (lambda t: t.log().select(history), lambda t: t.loaded_files(), lambda t: t.read(hidden_lineage=True).drop("ingestion_timestamp")):
        assert sorted(map(str, of(together).collect())) == sorted(map(str, of(single).collect()))
    assert together.log().count() == 5 and together.load_by_day(some) is None


def test_jobs_go_on_with_a_standing_table(spark, sf0001):
    target = shared_folder(spark, "test_standing")
    first = jobs.bronze_transactions(spark, sf0001, target=target)
    rows = first.count()
    again = jobs.bronze_transactions(spark, sf0001, target=target)
    assert again.count() == rows and again.select("ingestion_timestamp").distinct().count() == 1
    reloaded = jobs.bronze_transactions_reload(spark, sf0001, target=target)
    assert reloaded.select("ingestion_timestamp").distinct().first() != again.select("ingestion_timestamp").distinct().first()
    assert jobs.bronze_transactions(spark, sf0001, target=target).count() == reloaded.count()
    # A reader that began before the reload still gets the rows of its time.
    assert first.count() == rows
