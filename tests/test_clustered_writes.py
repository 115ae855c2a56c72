"""Which files a reader needs after a clustered write."""

from pyspark.sql import functions as F

from shelfwise.sources.tables import shared_folder, write_table


def test_a_filter_on_any_key_skips_files_along_a_curve(spark):
    pair = F.xxhash64("id")
    rows = spark.range(40_000).select(
        "id",
        F.when(F.col("id") % 500 > 0, F.concat(F.lit("é"), F.chr(97 + F.pmod(pair, F.lit(26))))).alias("kind"),
        F.pmod(F.shiftright(pair, 20), F.lit(1000)).cast("int").alias("units"),
    )
    needed = {}
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    # Small data would otherwise be coalesced into a single file.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for curve in (False, True):
            target = f"{shared_folder(spark, 'curve')}/table"
            write_table(rows, target, cluster_by=("kind", "units"), tie_breaker=("id",), curve=curve)
            written = spark.read.parquet(target)
            assert written.count() == 40_000 and written.agg(F.sum("id")).first()[0] == 40_000 * 39_999 // 2
            ranges = written.groupBy(F.input_file_name()).agg(*[f(c) for c in ("kind", "units") for f in (F.min, F.max)]).collect()
            assert len(ranges) > 50
            needed[curve] = [sum(r[low] <= value <= r[low + 1] for r in ranges) / len(ranges) for low, value in ((1, "ék"), (3, 400))]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    # Most files are skipped whichever key is filtered; sorted by both keys, the second one helps much less.
    assert max(needed[True]) < 0.5 and needed[True][1] < needed[False][1] / 2
    empty = f"{shared_folder(spark, 'curve')}/empty"
    write_table(rows.limit(0), empty, cluster_by=("kind", "units"), curve=True)
    assert spark.read.schema(rows.schema).parquet(empty).count() == 0
