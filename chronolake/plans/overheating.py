"""How likely an engine is to overheat soon, learned from how past readings went on."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronolake import schema as S
from chronolake.functions.time import MICROS, to_micros, ts_lit

HOT = 110.0                 # degrees above which an engine overheats
AHEAD_S = BEHIND_S = 600    # seconds that the forecast looks ahead, and that it knows of the past
SLICE_S = 1800
FEATURES = ["mean_temp", "highest_temp"]    # of the minutes up to a point, itself included


def points(readings: DataFrame) -> DataFrame:
    """The highest plausible engine temperature per vehicle and time."""
    return (S.valid_readings(readings).where(F.col("engine_temp").between(70, 120))
            .groupBy(S.KEY, S.TIME).agg(F.max("engine_temp").alias("engine_temp")))


def outlooks(found: DataFrame) -> DataFrame:
    """Points with what the minutes before tell (FEATURES) and the highest temperature in the minutes after.

    Windows run per vehicle and slice of time, so a vehicle with very many points is
    spread over tasks; points near a slice's border are copied to the next one as context.
    """
    at = F.unix_micros(S.TIME)
    slice_of = lambda t: t - F.pmod(t, F.lit(SLICE_S * MICROS))
    copies = F.array_distinct(F.array(*[slice_of(at + s * MICROS) for s in (-AHEAD_S, 0, BEHIND_S)]))
    order = Window.partitionBy(S.KEY, "slice").orderBy(at)
    before, after = order.rangeBetween(-BEHIND_S * MICROS, 0), order.rangeBetween(1, AHEAD_S * MICROS)
    return (found.withColumn("slice", F.explode(copies))
            .withColumn("mean_temp", F.avg("engine_temp").over(before))
            .withColumn("highest_temp", F.max("engine_temp").over(before))
            .withColumn("next_temp", F.max("engine_temp").over(after))
            .where(F.col("slice") == slice_of(at)).drop("slice")
            .where((F.col("engine_temp") <= HOT) & F.col("next_temp").isNotNull())
            .withColumn("overheated", F.col("next_temp") > HOT))


def learn(known: DataFrame) -> Column:
    """Probability of overheating as an expression over FEATURES, fitted on all rows of ``known``.

    With one outcome only, it is certain; with no rows, overheating isn't expected.
    """
    outcomes = {r[0] for r in known.select("overheated").distinct().collect()}
    if len(outcomes) < 2:
        return F.lit(1.0 if True in outcomes else 0.0)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        known.select(*FEATURES, F.col("overheated").cast("double").alias("label")))
    model = LogisticRegression(regParam=0.01).fit(rows)
    score = reduce(add, [F.lit(float(w)) * F.col(name) for name, w in zip(FEATURES, model.coefficients)],
                   F.lit(float(model.intercept)))
    return 1 / (1 + F.exp(-score))


def overheat_risk(readings: DataFrame, as_of, scored_s: int = 86400) -> DataFrame:
    """Risk that each point of the last ``scored_s`` seconds is followed by overheating, and whether it was.

    The model sees only readings from before that time, a risk none later than its point.
    Points above 110 degrees or without a later reading within ten minutes are left out.
    """
    end = to_micros(as_of)
    cutoff = end - scored_s * MICROS
    found = points(readings)
    # The last minutes before the cutoff have no full outlook there.
    known = outlooks(found.where(F.col(S.TIME) < ts_lit(cutoff))).where(
        F.col(S.TIME) < ts_lit(cutoff - AHEAD_S * MICROS))
    recent = found.where((F.col(S.TIME) >= ts_lit(cutoff - BEHIND_S * MICROS)) & (F.col(S.TIME) <= ts_lit(end)))
    return (outlooks(recent).where((F.col(S.TIME) >= ts_lit(cutoff)) & (F.col(S.TIME) <= ts_lit(end - AHEAD_S * MICROS)))
            .select(S.KEY, S.TIME, "engine_temp", "overheated", learn(known.checkpoint(eager=True)).alias("risk")))


OVERHEATED_SQL = """
WITH p AS (
  SELECT vehicle_id, time, max(engine_temp) AS engine_temp FROM vehicle_readings
  WHERE vehicle_id IS NOT NULL AND time IS NOT NULL AND engine_temp BETWEEN 70 AND 120 GROUP BY 1, 2
), o AS (
  SELECT *, max(engine_temp) OVER (PARTITION BY vehicle_id ORDER BY time
    RANGE BETWEEN CURRENT ROW AND INTERVAL '10 minutes' FOLLOWING EXCLUDE CURRENT ROW) AS later FROM p
)
SELECT vehicle_id, time, engine_temp, later > 110 AS overheated FROM o
WHERE engine_temp <= 110 AND later IS NOT NULL AND time >= TIMESTAMPTZ '2026-03-09 00:00:30+00'
  AND time + INTERVAL '10 minutes' <= TIMESTAMPTZ '2026-03-10 00:00:30+00'
"""
