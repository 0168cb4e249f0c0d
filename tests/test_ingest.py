import datetime as dt
import json
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from fleetlake.feeds import EMERGENCY, FEEDS, VEHICLE, WEATHER, feed_by_name
from fleetlake.operators.ingest import ingest
from fleetlake.sources import tables
from tests.conftest import messages_df
from tests.reference_parse import ddl_columns, parse

# Messages below are made up for the tests, including deliberately broken ones.
ODD_VEHICLE = [
    '{"id":"a","device_id":"D1","timestamp":"2026-03-02T07:15:49.370818","location":[14.5,121.2],'
    '"speed":35.5,"direction":"N","make":"M","model":"X","year":2019,"fuel_type":"Diesel"}',
    '{"id":"b","timestamp":"2026-03-02T07:15:49","speed":"35.5","year":"2019","location":[14.5]}',
    '{"id":"c","timestamp":"2026-03-02T07:15:49.370818+08:00","speed":2,"year":2.5,"location":"14.5,121.2"}',
    '{"id":"d","timestamp":"2026-03-02T07:15:49.3Z","speed":null,"year":null,"location":[]}',
    '{"id":"e","timestamp":"2026/03/04 10:15","speed":"NaN","location":["14.5","121.2"]}',
    '{"id":"f","timestamp":1772654762,"location":[null,3]}',
    '{"Id":"g","Timestamp":"2026-03-02T07:15:49","firmware":"1.2","location":[1,"x"]}',
    '{"id":"h","timestamp":"2026-03-04","speed":true,"year":true,"location":{"a":1}}',
    '[{"id":"k"}]', '', 'not json', '{"id": "cut', None,
    '{"id":"l\\u00e9\\ud83d\\ude00","device_id":" D1","timestamp":"2026-03-04 10:15:30"}',
    '{"id":"m","year":3000000000,"speed":1e40,"timestamp":1.5e9}',
]


def _vehicle_rows(spark, profile):
    m = messages_df(spark, [("vehicle_topic", v) for v in ODD_VEHICLE])
    return ingest(m, VEHICLE, profile).collect()


def test_one_row_per_message_and_broken_values(spark):
    rows = _vehicle_rows(spark, "declared")
    assert len(rows) == len(ODD_VEHICLE)
    by_id = {r["id"]: r for r in rows}
    nulls = [r for r in rows if all(v is None for v in r)]
    # top-level array, empty, broken, cut short, NULL
    assert len(nulls) == 5
    assert by_id["a"]["speed"] == pytest.approx(35.5)
    assert by_id["a"]["year"] == 2019
    assert by_id["a"]["location"] == "[14.5,121.2]"


def test_wrong_types_give_null_fields(spark):
    by_id = {r["id"]: r for r in _vehicle_rows(spark, "declared")}
    assert by_id["b"]["speed"] is None and by_id["b"]["year"] is None
    assert by_id["c"]["speed"] == 2.0 and by_id["c"]["year"] is None
    assert by_id["e"]["speed"] is None
    assert by_id["h"]["speed"] is None and by_id["h"]["year"] is None
    assert by_id["m"]["year"] is None
    assert by_id["c"]["location"] == "14.5,121.2"
    assert json.loads(by_id["h"]["location"]) == {"a": 1}


def test_event_time_forms(spark):
    by_id = {r["id"]: r for r in _vehicle_rows(spark, "declared")}
    assert by_id["a"]["timestamp"] == dt.datetime(2026, 3, 2, 7, 15, 49, 370818)
    assert by_id["b"]["timestamp"] == dt.datetime(2026, 3, 2, 7, 15, 49)
    assert by_id["c"]["timestamp"] == dt.datetime(2026, 3, 1, 23, 15, 49, 370818)
    assert by_id["d"]["timestamp"] == dt.datetime(2026, 3, 2, 7, 15, 49, 300000)
    assert by_id["e"]["timestamp"] is None
    assert by_id["f"]["timestamp"] == dt.datetime(2026, 3, 4, 20, 6, 2)
    assert by_id["h"]["timestamp"] is None
    assert by_id["m"]["timestamp"] is None
    assert by_id["lé😀"]["timestamp"] == dt.datetime(2026, 3, 4, 10, 15, 30)


def test_keys_are_case_sensitive_and_strings_kept_exactly(spark):
    rows = _vehicle_rows(spark, "declared")
    g = [r for r in rows if r["location"] == '[1,"x"]'][0]
    assert g["id"] is None and g["timestamp"] is None
    unicode_row = [r for r in rows if r["id"] == "lé😀"][0]
    assert unicode_row["device_id"] == " D1"


def test_complete_profile_decodes_position(spark):
    by_id = {r["id"]: r for r in _vehicle_rows(spark, "complete")}
    assert (by_id["a"]["latitude"], by_id["a"]["longitude"]) == (14.5, 121.2)
    assert (by_id["b"]["latitude"], by_id["b"]["longitude"]) == (14.5, None)
    assert (by_id["c"]["latitude"], by_id["c"]["longitude"]) == (None, None)
    assert (by_id["d"]["latitude"], by_id["d"]["longitude"]) == (None, None)
    assert (by_id["e"]["latitude"], by_id["e"]["longitude"]) == (None, None)
    assert (by_id["f"]["latitude"], by_id["f"]["longitude"]) == (None, 3.0)
    assert (by_id["h"]["latitude"], by_id["h"]["longitude"]) == (None, None)


def test_profiles_differ_on_the_lost_fields(spark):
    weather = ('{"id":"w","timestamp":"2026-03-02T07:15:49","wind_speed_kmh":12.5,'
               '"humidity_percent":70}')
    incident = ('{"id":"e","severity":"High","status":"Active","description":"x \\"y\\" {z}",'
                '"type":"Accident"}')
    m = messages_df(spark, [("weather_topic", weather), ("emergency_topic", incident)])
    wd = ingest(m, WEATHER, "declared").first()
    wc = ingest(m, WEATHER, "complete").first()
    assert wd["wind_speed_kph"] is None and "wind_speed_kmh" not in wd.asDict()
    assert wc["wind_speed_kmh"] == 12.5 and wc["humidity_percent"] == 70.0
    ed = ingest(m, EMERGENCY, "declared").first()
    ec = ingest(m, EMERGENCY, "complete").first()
    assert ed["severity"] is None and "status" not in ed.asDict()
    assert ec["severity"] == "High" and ec["status"] == "Active"
    assert ec["description"] == 'x "y" {z}'


def test_numeric_severity_kept_as_text(spark):
    m = messages_df(spark, [("emergency_topic", '{"id":"e","severity":2}')])
    assert ingest(m, EMERGENCY, "complete").first()["severity"] == "2"
    assert ingest(m, EMERGENCY, "declared").first()["severity"] == 2


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=0, abs_tol=0) or (math.isnan(a) and math.isnan(b))
    return a == b


def _same_text(a, b):
    """Compact JSON text may spell numbers differently; compare parsed values."""
    if a == b:
        return True
    try:
        return json.loads(a) == json.loads(b)
    except (TypeError, ValueError):
        return False


@pytest.mark.parametrize("table_dir", ["small", "odd"])
@pytest.mark.parametrize("feed_name", [f.name for f in FEEDS])
@pytest.mark.parametrize("profile", ["declared", "complete"])
def test_ingest_matches_plain_python_rules(spark, request, table_dir, feed_name, profile):
    root = request.getfixturevalue(table_dir)
    feed = feed_by_name(feed_name)
    got = ingest(tables.feed_messages(spark, root), feed, profile,
                 keep=("partition", "offset")).collect()
    raw = duckdb.connect().execute(
        f"SELECT \"partition\", \"offset\", value FROM '{root}/feed_messages.parquet' "
        f"WHERE topic = '{feed.topic}'").fetchall()
    cols = ddl_columns(feed.schema_ddl(profile))
    want = {(p, o): parse(v, cols, profile == "complete" and feed.has_location)
            for p, o, v in raw}
    assert len(got) == len(raw)
    for r in got:
        exp = want[(r["partition"], r["offset"])]
        for name, value in exp.items():
            if name == "location" or (name in ("severity",) and profile == "complete"):
                assert _same_text(r[name], value), (name, r[name], value)
            else:
                assert _same(r[name], value), (name, r[name], value)


def test_parse_event_time_zone(spark):
    m = messages_df(spark, [("vehicle_topic", '{"timestamp":"2026-03-02T08:00:00"}'),
                            ("gps_topic", '{"timestamp":"2026-03-02T08:00:00+08:00"}'),
                            ("gps_topic", '{"timestamp":1772409600}'),
                            ("gps_topic", '{"other":1}'),
                            ("gps_topic", '{"timestamp":null}')])
    from fleetlake.functions.json_fields import parse_options, payload_text
    raw = F.from_json(payload_text("value"), "timestamp string", parse_options("Asia/Manila"))
    typed = F.from_json(payload_text("value"), "timestamp timestamp", parse_options("Asia/Manila"))
    rows = m.select(raw.getField("timestamp").alias("raw"), typed.getField("timestamp").alias("t")) \
        .where("raw IS NOT NULL").collect()
    assert [r["t"] for r in rows] == [dt.datetime(2026, 3, 2, 0, 0)] * 3
    assert rows[2]["raw"] == "1772409600"
