"""Per-key sequence operators that stay balanced when one key is huge.

A window ``partitionBy(vehicle_id)`` sends every row of a vehicle to one
task; when one id holds a large share of all rows that task becomes the
job. These operators partition by (key, time slice) instead and stitch the
slices together through a per-slice summary, which has one row per key and
slice, so its size follows the time span, not the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronolake.functions.time import MICROS, floor_time

SLICE = "_slice"
DEFAULT_SLICE_S = 600


def with_slice(df: DataFrame, time_col: str, slice_s: int) -> DataFrame:
    return df.withColumn(SLICE, floor_time(time_col, slice_s))


def consecutive_pairs(df: DataFrame, keys: list[str], order: list[str], carry: list[str],
                      time_col: str, slice_s: int = DEFAULT_SLICE_S) -> DataFrame:
    """Each pair of consecutive rows of a key under ascending ``order``.

    Returns ``keys``, ``prev_<c>`` and ``<c>`` for every column ``c`` of
    ``order + carry``. ``order`` must start with ``time_col`` and be unique
    within a key (deduplicate first), so that the pairing is well defined.
    Pairs inside a slice come from ``lag``; the pair across each slice border
    joins the last row of one non-empty slice with the first of the next.
    """
    cols = list(dict.fromkeys(order + carry))
    sliced = with_slice(df.select(*keys, *cols), time_col, slice_s)
    w = Window.partitionBy(*keys, SLICE).orderBy(*[F.col(c) for c in order])
    row = F.struct(*[F.col(c) for c in cols])
    inner = (sliced.withColumn("_prev", F.lag(row).over(w))
                   .where(F.col("_prev").isNotNull())
                   .select(*keys, *[F.col("_prev")[c].alias(f"prev_{c}") for c in cols],
                           *[F.col(c) for c in cols]))
    # struct comparison follows field order, so ``order`` fields go first
    ordered_row = F.struct(*[F.col(c) for c in cols])
    summary = (sliced.groupBy(*keys, SLICE)
                     .agg(F.min(ordered_row).alias("_first"), F.max(ordered_row).alias("_last")))
    ws = Window.partitionBy(*keys).orderBy(SLICE)
    border = (summary.withColumn("_prev", F.lag("_last").over(ws))
                     .where(F.col("_prev").isNotNull())
                     .select(*keys, *[F.col("_prev")[c].alias(f"prev_{c}") for c in cols],
                             *[F.col("_first")[c].alias(c) for c in cols]))
    return inner.unionByName(border)


def session_partials(df: DataFrame, key: str, time_col: str, gap_s: float,
                     aggs: list[Column], slice_s: int = DEFAULT_SLICE_S,
                     out_col: str = "session_start") -> DataFrame:
    """Partial aggregates of sessions: a key's readings split wherever one
    follows the previous by more than ``gap_s`` (equal times never split).

    The row-level window runs once, per (key, slice); it only finds the
    breaks inside each slice. Rows are then aggregated per (key, slice,
    piece) with ``aggs`` and checkpointed, and everything after works on
    that small table: a window over each key's slices decides which pieces
    continue a session begun in an earlier slice. Returns ``key``,
    ``out_col``, the slice column, ``_min``/``_max`` (first and last time of
    the piece) and the ``aggs`` columns; merge pieces per (key, ``out_col``).
    """
    gap_us = int(gap_s * MICROS)
    sliced = with_slice(df, time_col, slice_s)
    t_us = F.unix_micros(F.col(time_col))
    w = Window.partitionBy(key, SLICE).orderBy(time_col)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag(t_us).over(w)
    is_break = prev.isNotNull() & ((t_us - prev) > gap_us)
    tagged = sliced.withColumn("_seg", F.last(F.when(is_break, F.col(time_col)), True).over(running))
    partials = (tagged.groupBy(key, SLICE, "_seg")
                .agg(F.min(time_col).alias("_min"), F.max(time_col).alias("_max"), *aggs)
                .checkpoint(eager=True))
    summary = (partials.groupBy(key, SLICE)
               .agg(F.min("_min").alias("_smin"), F.max("_max").alias("_smax"),
                    F.max("_seg").alias("_last_break")))
    ws = Window.partitionBy(key).orderBy(SLICE)
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    prev_max = F.lag("_smax").over(ws)
    first_starts = prev_max.isNull() | ((F.unix_micros("_smin") - F.unix_micros(prev_max)) > gap_us)
    summary = (summary.withColumn("_first_starts", first_starts)
               .withColumn("_carry", F.coalesce(F.col("_last_break"),
                                                F.when(F.col("_first_starts"), F.col("_smin"))))
               .withColumn("_inherited", F.last("_carry", True).over(before))
               .select(key, SLICE, F.when(F.col("_first_starts"), F.col("_smin"))
                       .otherwise(F.col("_inherited")).alias("_lead_start")))
    return (partials.join(summary, [key, SLICE], "inner")
            .withColumn(out_col, F.coalesce(F.col("_seg"), F.col("_lead_start")))
            .drop("_seg", "_lead_start"))


def trailing_mean(df: DataFrame, key: str, time_col: str, value_col: str, width_s: float,
                  out_col: str, slice_s: int = 900) -> DataFrame:
    """Mean of ``value_col`` over rows of the same key with time in
    ``(t - width, t]``, for every row, equal-time rows included.

    The window runs over sums and counts per (key, time) and its means are
    joined back, so rows at one instant cost it no more than one. Instants
    within ``width`` of a slice's end are copied into the next slice as
    look-back context, so each (key, slice) window sees all it needs. Rows
    need a key and a time.
    """
    if width_s > slice_s:
        raise ValueError("slice must be at least as wide as the averaging window")
    w_us = int(width_s * MICROS)
    instants = df.groupBy(key, time_col).agg(F.sum(value_col).alias("_sum"), F.count(value_col).alias("_n"))
    sliced = with_slice(instants, time_col, slice_s).withColumn("_halo", F.lit(False))
    slice_us = int(slice_s * MICROS)
    next_start = F.timestamp_micros(F.unix_micros(F.col(SLICE)) + F.lit(slice_us))
    halo = (sliced.where(F.unix_micros(F.col(time_col)) > F.unix_micros(next_start) - F.lit(w_us))
                  .withColumn(SLICE, next_start)
                  .withColumn("_halo", F.lit(True)))
    both = sliced.unionByName(halo)
    frame = (Window.partitionBy(key, SLICE)
             .orderBy(F.unix_micros(F.col(time_col)))
             .rangeBetween(-(w_us - 1), 0))
    means = (both.withColumn(out_col, F.sum("_sum").over(frame) / F.nullif(F.sum("_n").over(frame), F.lit(0)))
                 .where(~F.col("_halo")).select(key, time_col, out_col))
    return df.join(means, [key, time_col]).select(*df.columns, out_col)


def earliest_value(time: Column, value: Column) -> Column:
    """Mergeable aggregate: (time, -value) of the earliest non-NULL value,
    ties to the highest value. Merge with ``min``; read with ``-x.nv``."""
    return F.min(F.when(value.isNotNull(), F.struct(time.alias("t"), (-value).alias("nv"))))


def latest_value(time: Column, value: Column) -> Column:
    """Mergeable aggregate: (time, -value) of the latest non-NULL value,
    ties to the lowest value. Merge with ``max``; read with ``-x.nv``."""
    return F.max(F.when(value.isNotNull(), F.struct(time.alias("t"), (-value).alias("nv"))))
