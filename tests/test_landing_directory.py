"""Loading real CSV files from a landing directory."""

import os
import tempfile

from shelfwise.plans.bronze import BronzeTable
from shelfwise.sources.landing import landed_files_as_lines
from shelfwise.sources.tables import shared_folder


def _write(folder, name, text, mtime):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    os.utime(path, (mtime, mtime))
    return path


def test_directory_files_load_by_header(spark):
    landing = tempfile.mkdtemp(prefix="landing-test-")
    # Two made-up point-of-sale files: different column orders, CRLF line ends,
    # a quoted note with a comma and a doubled quote, and a trailing empty line.
    _write(landing, "2024/01/02/a.csv", "transaction_id,store_id,amount\r\n1,S1,2.50\r\n2,S1,3\r\n", 1704160800)
    _write(
        landing,
        "2024/01/03/b.csv",
        'amount,transaction_id,store_id,notes\n4.75,3,S2,"said ""hi"", left"\n\n',
        1704247200,
    )
    lines = landed_files_as_lines(spark, landing)
    assert lines.where("line_no = 1").count() == 2
    table = BronzeTable(spark, f"{shared_folder(spark, 'test_dir')}/bronze")
    result = table.load(lines)
    assert result.files == 2 and result.rows == 3
    rows = {r["transaction_id"]: r for r in table.read().collect()}
    assert rows[1]["amount"] == 2.5 and rows[1]["notes"] is None
    assert rows[3]["store_id"] == "S2" and rows[3]["notes"] == 'said "hi", left'
    assert rows[3]["source_file"].endswith("2024/01/03/b.csv")
    assert table.load(landed_files_as_lines(spark, landing)) is None


def test_streamed_landing_directory_loads_new_files_once(spark):
    from shelfwise.streaming.landing import ingest_landing_directory

    landing = tempfile.mkdtemp(prefix="landing-stream-")
    folder = shared_folder(spark, "test_landing_stream")
    table = BronzeTable(spark, f"{folder}/bronze")
    _write(landing, "a.csv", "transaction_id,amount\n1,1.5\n2,2.5\n", 1704160800)
    ingest_landing_directory(table, landing, f"{folder}/ck", max_files_per_trigger=1)
    assert sorted(r["transaction_id"] for r in table.read().collect()) == [1, 2]

    _write(landing, "b.csv", "amount,transaction_id,channel\n3.5,3,web\n", 1704247200)
    ingest_landing_directory(table, landing, f"{folder}/ck")
    rows = {r["transaction_id"]: r for r in table.read().collect()}
    assert sorted(rows) == [1, 2, 3] and rows[3]["channel"] == "web" and rows[1]["channel"] is None

    ingest_landing_directory(table, landing, f"{folder}/ck")
    assert table.read().count() == 3


def test_read_csv_directory_types_columns(spark):
    from shelfwise.plans.bronze_reports import read_csv_directory

    folder = tempfile.mkdtemp(prefix="csv-dir-")
    _write(folder, "x/1.csv", "id,price,when,label\n1,2.5,2024-01-01 00:00:00,a\n2,3,2024-01-02 00:00:00,b\n", 1704160800)
    _write(folder, "x/2.csv", "label,id\nc,3\n", 1704247200)
    df = read_csv_directory(spark, folder)
    assert df.dtypes[:4] == [("id", "int"), ("price", "double"), ("when", "timestamp"), ("label", "string")]
    assert sorted((r["id"], r["label"]) for r in df.collect()) == [(1, "a"), (2, "b"), (3, "c")]


def test_a_large_file_is_numbered_across_its_blocks(spark):
    folder = tempfile.mkdtemp(prefix="csv-blocks-")
    large = ["id,note", *(f"{i},{'é' * (i % 40)}" for i in range(3000))]
    _write(folder, "large.csv", "\r\n".join(large) + "\r\n", 1704160800)
    _write(folder, "small.csv", "id\n\n7", 1704160800)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        lines = landed_files_as_lines(spark, folder)
        assert spark.read.text(folder).rdd.getNumPartitions() > 5
        found = {(os.path.basename(r.file_path), r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    expected = {("large.csv", i + 1): line for i, line in enumerate(large)}
    assert found == expected | {("small.csv", 1): "id", ("small.csv", 2): "", ("small.csv", 3): "7"}
