import datetime as dt
import math
import random

from fleetlake.operators.evidence import incident_camera_evidence
from fleetlake.operators.reconcile import reconcile

PLACE = "timestamp timestamp, latitude double, longitude double"
START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _km(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(h))


def test_evidence_equals_comparing_every_pair(spark):
    rnd = random.Random(5)

    def place():
        return (START + dt.timedelta(seconds=rnd.randrange(3600)), rnd.uniform(14.5, 14.56), rnd.uniform(121, 121.06))

    incidents = [(f"i{n}", *place()) for n in range(60)] + [("none", START, None, 121.0), (None, *place())]
    traffic = [(f"https://x/traffic_p{n % 90}.jpg", *place()) for n in range(150)] + [("https://x/other.jpg", *place())]
    # Every third image is empty, every seventh was never stored.
    images = {f"p{n}": n % 3 > 0 for n in range(90) if n % 7}
    snaps = [(i, dt.datetime(2026, 3, 2), None, bytearray(b"x" if ok else b"")) for i, ok in images.items()]
    snaps.append(("p1", dt.datetime(2026, 3, 3), bytearray(b""), bytearray(b"x")))  # a later, empty upload
    images["p1"] = False
    want = {}
    for i, at, lat, lon in incidents:
        if i:
            found = []
            for url, t, la, lo in traffic:
                image = url[len("https://x/traffic_"):-4]
                if lat is not None and images.get(image) and abs((t - at).total_seconds()) <= 300:
                    km = _km(lat, lon, la, lo)
                    if km <= 2:
                        found.append((abs((t - at).total_seconds()), km, image))
            want[i] = min(found)[2] if found else None
    got = incident_camera_evidence(spark.createDataFrame(incidents, f"id string, {PLACE}"),
                                   spark.createDataFrame(traffic, f"snapshot string, {PLACE}"),
                                   spark.createDataFrame(snaps, "id string, fetched_at timestamp_ntz, "
                                                                "primary_image binary, secondary_image binary"))
    assert {r.incident_id: r.image_id for r in got.collect()} == want
    assert len(set(want.values())) > 5


def test_reconcile_counts_lost_and_doubled_rows(spark):
    schema = "id string, timestamp timestamp"
    day = START + dt.timedelta(days=1)
    want = spark.createDataFrame([("a", START), ("a", START), ("b", day), (None, None), (None, None)], schema)
    have = spark.createDataFrame([("a", START), ("b", day), ("b", day), (None, None), (None, None)], schema)
    got = {str(r.event_day): tuple(r)[2:] for r in reconcile({"gps": want}, {"gps": have}).collect()}
    assert got == {"2026-03-02": (2, 1, 1, 0), "2026-03-03": (1, 2, 0, 1), "None": (2, 2, 0, 0)}
