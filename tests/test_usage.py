import pytest
from chronolake.plans import usage


def test_depots_near_the_date_line_and_a_pole(spark):
    """Made-up depots whose circles cross the grid's edges."""
    depots = spark.createDataFrame([(1, "line", 10.0, 179.999, 1000.0), (2, "pole", 89.999, 0.0, 1000.0)],
                                   "depot_id long, depot_name string, latitude double, longitude double, radius_m double")
    rows = [(7, 10.0, -179.999), (7, 89.999, 180.0), (7, 10.0, 179.9)]
    readings = spark.createDataFrame(rows, "vehicle_id long, latitude double, longitude double").selectExpr(
        "timestamp_seconds(1000) as time", "*")
    assert sorted(r["depot_id"] for r in usage.depot_visits(readings, depots).collect()) == [1, 2]
