from fleetlake.feeds import EMERGENCY, FEEDS, GPS, VEHICLE, WEATHER


def test_schemas_need_no_session_and_keep_column_order():
    assert VEHICLE.schema().fieldNames() == ["id", "device_id", "timestamp", "location", "speed",
                                             "direction", "make", "model", "year", "fuel_type"]
    assert [f.dataType.simpleString() for f in VEHICLE.schema().fields][2:5] == [
        "timestamp", "string", "float"]


def test_profiles_differ_exactly_on_the_lost_fields():
    assert "wind_speed_kph" in WEATHER.columns("declared")
    assert "wind_speed_kmh" not in WEATHER.columns("declared")
    assert WEATHER.columns("complete")[8] == "wind_speed_kmh"
    decl = {f.name: f.dataType.simpleString() for f in EMERGENCY.schema("declared").fields}
    comp = {f.name: f.dataType.simpleString() for f in EMERGENCY.schema("complete").fields}
    assert decl["severity"] == "int" and comp["severity"] == "string"
    assert {"status", "description"} <= set(comp) and not {"status", "description"} & set(decl)


def test_complete_profile_adds_position_where_a_location_is_sent():
    for f in FEEDS:
        cols = f.columns("complete")
        assert (cols[-2:] == ["latitude", "longitude"]) == f.has_location
    assert GPS.columns("complete") == GPS.columns("declared")


def test_topics_tables_and_producer_keys():
    assert [f.topic for f in FEEDS] == ["vehicle_topic", "gps_topic", "traffic_topic",
                                        "weather_topic", "emergency_topic"]
    assert [f.table for f in FEEDS][0] == "vehicle_data"
    for f in FEEDS:
        assert set(dict(f.key_types)) <= set(f.producer_keys)
