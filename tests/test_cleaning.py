import math

import pandas as pd
from pyspark.sql import functions as F

from chronolake import jobs
from chronolake import schema as S
from chronolake.functions.measures import QUANTIZE_DIGITS, clamp, quantize
from chronolake.plans import analytics
from tests.duck_compare import assert_same, duck


def test_quantize_rounds_to_nearest_and_is_idempotent(spark, odd):
    raw = S.valid_readings(jobs.read_readings(spark, odd)).select(*S.READING_COLUMNS)
    once = jobs.quantize_readings(spark, odd)
    assert once.count() == raw.count()
    twice = quantize(once)
    assert once.exceptAll(twice).count() == 0
    pair = raw.withColumn("_id", F.monotonically_increasing_id()).toPandas()
    q = quantize(spark.createDataFrame(pair)).toPandas()
    for col, digits in QUANTIZE_DIGITS.items():
        for a, b in zip(pair[col], q[col]):
            if a is None or (isinstance(a, float) and math.isnan(a)):
                assert b is None or math.isnan(b)
                continue
            assert abs(a - b) <= 0.5 * 10 ** -digits * (1 + 1e-9) + 1e-12 * abs(a)
            assert round(b * 10 ** digits) == round(b * 10 ** digits, 6)


def test_quantize_made_up_values(spark):
    df = spark.createDataFrame([(12.345, 45.678, 90.05, 12.9716987, None)],
                               "speed_kph double, fuel_pct double, engine_temp double, "
                               "latitude double, longitude double")
    r = quantize(df).collect()[0]
    assert r.speed_kph == 12.3 and r.fuel_pct == 45.68 and r.latitude == 12.971699
    assert r.engine_temp in (90.0, 90.1) and r.longitude is None


def test_clamp_keeps_nulls_and_is_idempotent(spark):
    df = spark.createDataFrame([(327.6, -3.0, -40.0), (None, 150.0, 130.0), (50.0, None, None)],
                               "speed_kph double, fuel_pct double, engine_temp double")
    once = clamp(df)
    assert [tuple(r) for r in once.collect()] == [(120.0, 0.0, 70.0), (None, 150.0, 120.0),
                                                 (50.0, None, None)]
    assert clamp(once).exceptAll(once).count() == 0


def test_out_of_range_job_writes_quarantine(spark, odd):
    got = jobs.out_of_range_readings(spark, odd)
    assert "FileScan parquet" in got._jdf.queryExecution().executedPlan().toString()
    assert_same(got, duck(odd, analytics.OUT_OF_RANGE_READINGS_SQL))


def test_approx_distinct_within_tolerance(spark, sf001):
    got = jobs.approx_distinct_vehicles(spark, sf001).toPandas()
    exact = duck(sf001, """SELECT time_bucket(INTERVAL '1 hour', time) AS hour, count(*) AS readings,
        count(DISTINCT vehicle_id) AS n FROM vehicle_readings
        WHERE time IS NOT NULL AND vehicle_id IS NOT NULL GROUP BY 1""")
    exact["hour"] = exact["hour"].dt.tz_convert("UTC").dt.tz_localize(None)
    m = got.merge(exact, on="hour", suffixes=("", "_exact"))
    assert len(m) == len(exact) == len(got)
    assert (m["readings"] == m["readings_exact"]).all()
    assert ((m["approx_vehicles"] - m["n"]).abs() <= (0.05 * m["n"]).clip(lower=1)).all()


def test_approx_quantiles_within_rank_error(spark, sf001):
    got = jobs.approx_speed_quantiles(spark, sf001).toPandas()
    raw = duck(sf001, """SELECT time_bucket(INTERVAL '1 hour', time) AS hour, vehicle_id, speed_kph
        FROM vehicle_readings WHERE time IS NOT NULL AND vehicle_id IS NOT NULL AND speed_kph IS NOT NULL""")
    raw["hour"] = raw["hour"].dt.tz_convert("UTC").dt.tz_localize(None)
    groups = {k: sorted(g["speed_kph"]) for k, g in raw.groupby(["hour", "vehicle_id"])}
    assert len(groups) == len(got)
    for row in got.itertuples():
        values = groups[(pd.Timestamp(row.hour), row.vehicle_id)]
        n = len(values)
        assert row.speed_readings == n
        for q, v in ((0.5, row.p50_speed), (0.95, row.p95_speed)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
