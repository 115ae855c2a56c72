import datetime as dt

from shelfwise import jobs
from shelfwise.sources.landing import ragged_lines


def test_surplus_cells_are_kept_as_written(spark):
    # Made-up landed lines, some with broken quoting.
    at = dt.datetime(2024, 1, 2)
    lines = ['id,"a,b",note', "1,2,3", '1,"x, ""y""",3', "1,2,3, four ,,", "1,2", "", ",,", '1,2,3,"a,b","say ""hi"""', '1,2,"open, end', "," * 5]
    rows = [("f.csv", at, i, line) for i, line in enumerate(lines, 1)] + [("g.csv", at, 1, "id"), ("g.csv", at, 2, "1,2"), ("g.csv", at, 3, "1")]
    found = ragged_lines(spark.createDataFrame(rows, "file_path string, landed_at timestamp, line_no int, line string"))
    assert {(r.file_path, r.line_no): (r.header_cells, r.line_cells, r.surplus_cells) for r in found.collect()} == {
        ("f.csv", 4): (3, 6, [" four ", "", ""]),
        ("f.csv", 5): (3, 2, []),
        ("f.csv", 8): (3, 5, ["a,b", 'say "hi"']),
        ("f.csv", 10): (3, 6, ["", "", ""]),
        ("g.csv", 2): (1, 2, ["2"]),
    }


def test_reports_continue_a_standing_table(spark, sf0001, tmp_path):
    first = jobs.ingest_audit(spark, sf0001, str(tmp_path)).first()
    again = jobs.ingest_audit(spark, sf0001, str(tmp_path)).first()
    assert first == again and first.total_records > 0
    assert spark.read.parquet(f"{tmp_path}/bronze_transactions/log").count() == 1
