"""Column expressions shared by the queries and jobs."""

from chronolake.functions.time import (as_timestamp, ceil_time, epoch_seconds, floor_time,
                                       seconds_between, time_range, to_micros, trailing,
                                       ts_lit, utc_date)
from chronolake.functions.measures import clamp, haversine_km, quantize
from chronolake.functions.format import percent_saved, pretty_size, qualified_name

__all__ = ["as_timestamp", "ceil_time", "epoch_seconds", "floor_time", "seconds_between",
           "time_range", "to_micros", "trailing", "ts_lit", "utc_date", "clamp",
           "haversine_km", "quantize", "pretty_size", "percent_saved", "qualified_name"]
