"""Written tables: what a write leaves behind."""

from pyspark.sql import functions as F

from touchline.sources.sinks import CLEAN_UP, write_table


def test_write_gives_the_rows_back_and_restores_the_session(spark, tmp_path):
    before = spark.conf.get(CLEAN_UP, None)
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).agg(F.count("*").alias("n"))
    table = write_table(counts, str(tmp_path / "counts"))
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, counts.collect()))
    assert spark.conf.get(CLEAN_UP, None) == before
