"""fleetlake: vehicle and roadside telemetry on Spark.

Five JSON feeds (vehicle, gps, traffic camera, weather, emergency incident)
are read from a broker log, parsed into typed rows, landed as append-only
Parquet lake tables and analysed with DataFrame plans.  Planned journeys
(routes and their ticks) are turned into the same feeds, so a fleet can be
simulated and checked end to end with Spark jobs.
"""

from fleetlake.feeds import FEEDS, Feed, feed_by_name

__all__ = ["FEEDS", "Feed", "feed_by_name"]
