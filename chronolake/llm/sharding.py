"""Documents packed into shards of near-equal bytes, copies kept together.

Groups of equal texts are packed largest first, each into the shard with the
least room that still takes it (best-fit decreasing). Groups of one size are
interchangeable, so the packing itself runs over the distinct sizes, rounded up
to four digits: at most 9,000 for each power of ten, however many groups there
are. Spark then numbers the groups by size and looks up each one's shard.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.llm.storage import numbered, stored, unused

SHARDS = 24
ROW_BYTES = 8       # what a document takes besides its text


def pack_groups(sizes: list[tuple[int, int]], capacity: int) -> tuple[list[tuple[int, int]], int]:
    """Best-fit decreasing over (size, count) pairs, largest size first.

    Returns runs of groups as (groups before the run, shard), and the number of
    shards opened. Room left is kept in order and searched by bisection.
    """
    room: list[tuple[int, int]] = []
    runs, placed, opened = [], 0, 0
    for size, count in sizes:
        while count:
            at = bisect_left(room, (size, -1))
            if at == len(room):
                room.append((max(capacity, size), opened))
                opened += 1
                at = len(room) - 1
            left, shard = room.pop(at)
            # The tightest shard stays the tightest until it is too full for this size.
            taken = min(count, left // size)
            insort(room, (left - taken * size, shard))
            runs.append((placed, shard))
            placed += taken
            count -= taken
    return runs, opened


def smallest_capacity(sizes: list[tuple[int, int]], shards: int) -> int:
    """About the least capacity with which the packing opens at most ``shards``."""
    total = sum(s * c for s, c in sizes)
    low, high = -(-total // shards), 2 * (total // shards) + 2 * max((s for s, _ in sizes), default=0) + 1
    while high - low > max(low // 100_000, 1):
        middle = (low + high) // 2
        if pack_groups(sizes, middle)[1] <= shards:
            high = middle
        else:
            low = middle
    return low if pack_groups(sizes, low)[1] <= shards else high


def shard_groups(rows: DataFrame, shards: int = SHARDS, capacity: int | None = None) -> DataFrame:
    """``group_key``, ``shard`` for rows of ``group_key``, ``size``.

    Rows of one key go together and sizes are at least 1. With a ``capacity``,
    as many shards are used as the packing needs, and a larger group gets one
    of its own; otherwise the capacity is the least that fits ``shards``.
    """
    groups = rows.groupBy("group_key").agg(F.sum("size").alias("bytes"))
    unit = F.pow(F.lit(10), F.greatest(F.floor(F.log10("bytes")) - 3, F.lit(0))).cast("long")
    groups = numbered(groups.withColumn("bytes", F.ceil(F.col("bytes") / unit) * unit),
                      [F.desc("bytes"), "group_key"])
    sizes = [(r["bytes"], r["count"]) for r in groups.groupBy("bytes").count().orderBy(F.desc("bytes")).collect()]
    runs, _ = pack_groups(sizes, capacity or smallest_capacity(sizes, shards))
    starts = np.array([r[0] for r in runs], np.int64)
    owner = np.array([r[1] for r in runs], np.int32)

    def shard(position: pa.Array) -> pa.Array:
        return pa.array(owner[np.searchsorted(starts, position.to_numpy(), side="right") - 1])

    return groups.select("group_key", F.arrow_udf(shard, "int")("position").alias("shard"))


def text_size(text: str = "text"):
    """UTF-8 bytes of a text, and what its row takes besides."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def text_key(text: str = "text"):
    """Equal for equal texts; a null text equals an empty one."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def shard_documents(docs: DataFrame, shards: int = SHARDS, capacity: int | None = None) -> DataFrame:
    """``docs`` with a column ``shard`` from 0 (an existing one is replaced).

    Needs ``text``. Equal texts share a shard; an empty table stays empty.
    """
    docs = docs.drop("shard")
    key, = unused(docs, "_key")
    docs = docs.withColumn(key, text_key())
    placed = stored(shard_groups(docs.select(F.col(key).alias("group_key"), text_size().alias("size")),
                                 shards, capacity), "shards")
    return docs.join(placed.withColumnRenamed("group_key", key), key).drop(key)


def slots(rows: DataFrame, order: list) -> DataFrame:
    """``rows`` with gapless places ``slot`` from 0 within each ``shard``."""
    rows = numbered(rows, ["shard", *order])
    first = rows.groupBy("shard").agg(F.min("position").alias("_first"))
    return rows.join(first, "shard").withColumn("slot", F.col("position") - F.col("_first")).drop("position", "_first")
