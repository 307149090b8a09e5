import pytest
from pyspark.sql import functions as F
from chronolake.functions.format import percent_saved, pretty_size, qualified_name


def test_pretty_size_ladder(spark):
    cases = [(0, "0 bytes"), (10239, "10239 bytes"), (10240, "10 kB"),
             (5544 * 1024, "5544 kB"), (1696 * 1024, "1696 kB"),
             (10239 * 1024 + 511, "10239 kB"), (10239 * 1024 + 512, "10 MB"),
             (114 * 1024 * 1024, "114 MB"), (3 * 1024 ** 4, "3072 GB"),
             (20000 * 1024 ** 4, "20000 TB"), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "b long")
    got = [r[0] for r in df.select(pretty_size(F.col("b"))).collect()]
    assert got == [e for _, e in cases]


def test_percent_saved_rounding(spark):
    cases = [(5544 * 1024, 1696 * 1024, 69.4), (0, 0, None), (1000, 1000, 0.0),
             (2000, 1001, 50.0), (2000, 999, 50.1), (1000, 1500, -50.0),
             (200000, 199990, 0.0), (200000, 199900, 0.1), (None, 5, None)]
    df = spark.createDataFrame([(b, a) for b, a, _ in cases], "b long, a long")
    got = [r[0] for r in df.select(percent_saved(F.col("b"), F.col("a"))).collect()]
    assert got == [e for _, _, e in cases]


def test_qualified_name(spark):
    df = spark.createDataFrame([("fleet", "chunk_start=1772323200")], "s string, n string")
    assert df.select(qualified_name(F.col("s"), F.col("n"))).collect()[0][0] == \
        "fleet.chunk_start=1772323200"
