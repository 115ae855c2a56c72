"""Column functions against Python's own string methods and the business edge cases."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.functions import retail
from shelfwise.functions.dates import DEFAULT_AS_OF, whole_days_since
from shelfwise.functions.numeric import coerce_number, coerce_whole_int
from shelfwise.functions.text import STRIP_CHARACTERS, strip_text, title_text

ALPHABET = st.sampled_from(list("abcXYZ '-3.\t 　éÉ") + list(STRIP_CHARACTERS))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=20), min_size=1, max_size=40))
def test_strip_and_title_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(strip_text(F.col("s")).alias("a"), title_text(F.col("s")).alias("b")).collect()
    assert [r["a"] for r in got] == [v.strip() for v in values]
    assert [r["b"] for r in got] == [v.title() for v in values]


def test_title_examples(spark):
    rows = [("o'neil-smith 3m",), ("USA",), (" 1 main st ",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(title_text(strip_text(F.col("s")))).collect()]
    assert got == ["O'Neil-Smith 3M", "Usa", "1 Main St", None]


def test_number_parsing(spark):
    texts = ["1250000.00", " 5000 ", "1e7", "NaN", "n/a", "1,200,000", "$5m", "", None, "5d", "Infinity", "12.5", "500.0", "many", "1e400"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select(coerce_number(F.col("s")).alias("n"), coerce_whole_int(F.col("s")).alias("i")).collect()
    assert [r["n"] for r in got] == [1250000.0, 5000.0, 1e7, None, None, None, None, None, None, None, None, 12.5, 500.0, None, None]
    assert [r["i"] for r in got] == [1250000, 5000, 10000000, None, None, None, None, None, None, None, None, None, 500, None, None]


def test_account_tier_edges(spark):
    cases = [(999999.99, 49, "Small"), (1e6, None, "Medium"), (None, 50, "Medium"), (1e7, 1, "Large"),
             (0.0, 500, "Large"), (1e8, 1, "Enterprise"), (None, 5000, "Enterprise"), (None, None, "Small")]
    df = spark.createDataFrame([(r, e) for r, e, _ in cases], "r double, e int")
    got = [x[0] for x in df.select(retail.account_tier(F.col("r"), F.col("e"))).collect()]
    assert got == [c[2] for c in cases]


def test_price_tier_edges(spark):
    cases = [("9.99", "Budget"), ("10.00", "Standard"), ("49.99", "Standard"), ("50.00", "Premium"),
             ("199.99", "Premium"), ("200.00", "Luxury"), ("0.00", "Budget"), ("-5.00", "Budget"), (None, "Standard")]
    df = spark.createDataFrame([(p,) for p, _ in cases], "p string").select(F.col("p").cast("decimal(10,2)").alias("p"))
    got = [x[0] for x in df.select(retail.price_tier(F.col("p"))).collect()]
    assert got == [c[1] for c in cases]


def test_inventory_edges(spark):
    inf = float("inf")
    cases = [
        (0, 10, True, "OUT_OF_STOCK", 0.0), (10, 10, True, "LOW_STOCK", 100.0), (11, 10, False, "NORMAL", 110.0),
        (30, 10, False, "NORMAL", 300.0), (31, 10, False, "OVERSTOCKED", 310.0), (1, 32, True, "LOW_STOCK", 3.12),
        (5, 0, False, "OVERSTOCKED", inf), (0, 0, True, "OUT_OF_STOCK", None), (-1, 10, True, "NORMAL", -10.0),
        (0, -1, False, "OVERSTOCKED", -0.0), (None, 10, False, "NORMAL", None),
        (2000000000, 2000000000, True, "LOW_STOCK", 100.0),
    ]
    df = spark.createDataFrame([(q, r) for q, r, *_ in cases], "q int, r int")
    q, r = F.col("q"), F.col("r")
    got = df.select(retail.needs_reorder(q, r), retail.stock_status(q, r), retail.stock_health_pct(q, r)).collect()
    assert [tuple(x) for x in got] == [tuple(c[2:]) for c in cases]


def test_days_since(spark):
    rows = [(dt.datetime(2024, 12, 31, 13),), (dt.datetime(2024, 12, 31, 12),), (dt.datetime(2025, 1, 1, 13),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp")
    got = [x[0] for x in df.select(whole_days_since(F.col("t"), DEFAULT_AS_OF)).collect()]
    assert got == [0, 1, -1, None]
    dates = spark.createDataFrame([(dt.date(2024, 12, 31),), (dt.date(2025, 1, 1),), (dt.date(2025, 1, 2),)], "d date")
    got = [x[0] for x in dates.select(whole_days_since(F.col("d"), DEFAULT_AS_OF, is_date=True)).collect()]
    assert got == [1, 0, -1]


def test_title_case_keeps_letters_that_grow_in_upper_case(spark):
    assert spark.sql("SELECT 'ŉamen o''neil 3m' AS t").select(title_text("t")).first()[0] == "ʼNamen O'Neil 3M"
