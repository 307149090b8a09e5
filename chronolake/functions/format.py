"""Report formatting: human-readable sizes and exact percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Units of human-readable sizes, each 1024 times the previous.
SIZE_UNITS = ["kB", "MB", "GB", "TB"]
SIZE_LIMIT = 10240


def pretty_size(col: Column) -> Column:
    """Byte count as text: '<n> bytes' below 10240, else the first unit of
    kB, MB, GB, TB whose value rounded half up is below 10240 (TB beyond)."""
    b = col.cast("long")
    # value / 1024^i rounded half up, as an exact shift of a non-negative count
    rounded = [F.shiftright(b + F.lit(1 << (10 * i - 1)), 10 * i)
               for i in range(1, len(SIZE_UNITS) + 1)]
    expr = F.when(b < SIZE_LIMIT, F.concat(b.cast("string"), F.lit(" bytes")))
    for unit, r in zip(SIZE_UNITS, rounded):
        expr = expr.when(r < SIZE_LIMIT, F.concat(r.cast("string"), F.lit(f" {unit}")))
    expr = expr.otherwise(F.concat(rounded[-1].cast("string"), F.lit(f" {SIZE_UNITS[-1]}")))
    return F.when(b.isNotNull(), expr)


def percent_saved(before: Column, after: Column) -> Column:
    """100 x (1 - after / before), computed exactly on integers and rounded
    half away from zero to one decimal; NULL when ``before`` is 0 or NULL."""
    b = before.cast("decimal(38,0)")
    num = (b - after.cast("decimal(38,0)")) * F.lit(1000).cast("decimal(38,0)")
    # floor((2|num| + b) / 2b) on integers: |num| / b rounded half up
    tenths = F.floor((F.abs(num) * 2 + b) / (b * 2))
    exact = F.when((F.abs(num) * 2 + b) < tenths * b * 2, tenths - 1).otherwise(tenths)
    signed = F.when(num < 0, -exact).otherwise(exact)
    return F.when(b != 0, signed.cast("double") / F.lit(10.0))


def qualified_name(schema: Column, name: Column) -> Column:
    """``schema.name`` label of a chunk or table (generated names need no quoting)."""
    return F.format_string("%s.%s", schema, name)
