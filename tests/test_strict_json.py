"""Made-up messages that are nearly valid: ingest and audit must agree on them."""

import json

from fleetlake.feeds import GPS
from fleetlake.operators.audit import audit_feed_contract
from fleetlake.operators.ingest import ingest
from tests.conftest import messages_df

GOOD = {"id": "a", "device_id": "d", "timestamp": "2026-03-02T07:15:49", "speed": 1.5, "direction": "N", "vehicle_type": "car"}


def texts():
    good = json.dumps(GOOD)
    broken = [f"{good} garbage", f"{good}{good}", f"{good},{good}", good.replace('"', "'"), f"[{good}]", good[:-5], "1", ""]
    times = [json.dumps(GOOD | {"timestamp": t}) for t in ("2026-03-0207:15:49", "2026-03-02T 07:15:49", "2026-03-02  07:15:49")]
    return good, broken, times


def test_only_one_whole_object_is_a_record(spark):
    good, broken, times = texts()
    sent = messages_df(spark, [(GPS.topic, t) for t in [good, *broken, *times, good.replace("T07", " 07")]])
    rows = {r.offset: r for r in ingest(sent, GPS, keep=("offset",)).collect()}
    status = {r.offset: (r.status, r.problems) for r in audit_feed_contract(sent, (GPS,)).collect()}
    n = len(broken)
    assert rows[0].id == "a" and rows[0].timestamp is not None and status[0] == ("valid", [])
    for i in range(1, n + 1):
        assert all(v is None for v in rows[i][1:]), broken[i - 1]
        assert status[i][0] in ("unparseable", "no_value"), broken[i - 1]
    for i in range(n + 1, n + 4):
        assert rows[i].id == "a" and rows[i].timestamp is None, times[i - n - 1]
        assert status[i] == ("invalid", ["type:timestamp"])
    assert rows[n + 4].timestamp == rows[0].timestamp and status[n + 4] == ("valid", [])


def test_objects_are_merged_by_key(spark, tmp_path):
    from fleetlake.sources.objects import read_objects, store_objects

    store = str(tmp_path / "store")
    kept = {}
    for batch in (["a", "b", "c"], ["d"], ["a", "e"], ["a", "e"]):
        rows = [(k, f"{k}{len(kept)}".encode(), "image/jpeg", k) for k in batch]
        kept |= {r[0]: r[1] for r in rows}
        store_objects(spark.createDataFrame(rows, "object_key string, content binary, content_type string, url string"), store)
        assert {r.object_key: bytes(r.content) for r in read_objects(spark, store).collect()} == kept
        assert read_objects(spark, store).count() == len(kept)
