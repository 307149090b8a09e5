import datetime as dt

import pytest
from pyspark.sql import functions as F

from chronolake import jobs
from chronolake import schema as S
from chronolake.plans import cleaning, overheating
from tests.duck_compare import assert_same, duck


def test_clean_readings(spark, odd):
    readings, clean = jobs.read_readings(spark, odd), jobs.clean_readings(spark, odd)
    assert_same(clean, duck(odd, cleaning.CLEAN_READINGS_SQL))
    assert clean.agg(F.sum("copies")).first()[0] + cleaning.unusable(readings).count() == readings.count()


def test_reasons_for_unusable_readings(spark):
    now = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
    make = lambda time, vehicle: (time, vehicle, 1.0, 1.0, 1.0, 1.0, 1.0, now)
    day = dt.timedelta(days=1)
    found = cleaning.unusable(spark.createDataFrame(
        [make(now, None), make(None, None), make(None, 1), make(now + day, 1), make(now - 31 * day, 1), make(now - 30 * day, 1)],
        S.READINGS_SCHEMA))
    assert sorted(r["reason"] for r in found.collect()) == ["time"] * 3 + ["vehicle"] * 2


def test_overheat_risk_ranks_better_than_temperature(spark, sf001):
    got = jobs.overheat_risk(spark, sf001)
    assert_same(got.drop("risk"), duck(sf001, overheating.OVERHEATED_SQL))
    scored = got.toPandas()
    hot = scored["overheated"]

    def area(score):
        rank, n = score.rank(), hot.sum()
        return (rank[hot].sum() - n * (n + 1) / 2) / (n * (len(hot) - n))

    assert scored["risk"].between(0, 1).all() and area(scored["risk"]) > area(scored["engine_temp"])


@pytest.mark.parametrize("temperature, risk", [(90.0, 0.0), (None, 0.0)])
def test_risk_without_two_outcomes_is_certain(spark, temperature, risk):
    """Known days never overheat, or have no temperatures at all."""
    end = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
    times = [end - dt.timedelta(minutes=5 * i) for i in range(600)]
    rows = [(t, 1, 1.0, 1.0, 100.0 if t > end - dt.timedelta(days=1) else temperature, 1.0, 1.0, t) for t in times]
    scored = overheating.overheat_risk(spark.createDataFrame(rows, S.READINGS_SCHEMA), end)
    assert {r["risk"] for r in scored.collect()} == {risk}
