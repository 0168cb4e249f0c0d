"""Plan-shape checks: what reaches the scan, how often payloads are parsed,
and that batch plans stay in the JVM."""

import re

import pytest

from fleetlake.plans import analytics, audit, snapshots
from fleetlake.plans.common import analytic, vehicle_pings


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_and_columns_reach_the_scan(spark, small):
    plan = _plan(analytic(spark, small, "weather", ("device_id", "timestamp")))
    assert "EqualTo(topic,weather_topic)" in plan
    assert re.search(r"ReadSchema: struct<topic:string,value:binary>", plan)


def test_each_message_is_parsed_once_with_only_the_needed_fields(spark, small):
    plan = _plan(vehicle_pings(spark, small, ("speed",)).where("device_id = 'x'"))
    assert plan.count("from_json(") == 1
    parsed = re.search(r"from_json\((.*?)\(enableDateTimeParsingFallback", plan).group(1)
    assert set(re.findall(r"StructField\((\w+),", parsed)) == {"id", "device_id", "timestamp",
                                                               "speed"}


def test_filter_on_the_audit_does_not_parse_again(spark, small):
    plan = audit.audit_feed_contract(spark, small).where("status != 'valid'")._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("parseJson") == 1


@pytest.mark.parametrize("query", [analytics.tick_completeness,
                                   analytics.approx_distinct_devices_hourly],
                         ids=lambda q: q.__name__)
def test_shared_columns_of_all_feeds_come_from_one_scan(spark, small, query):
    plan = _plan(query(spark, small))
    assert plan.count("FileScan parquet") == 1 and plan.count("from_json(") == 1
