"""Land the five feeds continuously: the job to submit to a cluster.

    spark-submit --packages <kafka connector> --conf spark.checkpoint.dir=<shared folder> \\
        fleetlake/land.py kafka://broker:9092 s3a://lake --trigger "30 seconds"

Spark settings go with ``--conf`` as for any job: ``spark.hadoop.fs.s3a.*``
for the object store and ``spark.fleetlake.kafka.<option>`` for options of the
Kafka source, such as ``kafka.security.protocol``.  The job runs until one
feed fails, then stops the others and ends with that error; submitted again,
it goes on where it stopped.
"""

from __future__ import annotations

import argparse

from fleetlake.session import builder
from fleetlake.streaming.lake import LakeLayout, land_feeds


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Land the five feeds as Parquet tables.")
    parser.add_argument("source", help="kafka://host:port,... or a folder of Parquet log files")
    parser.add_argument("lake", help="lake root; tables lie in data/, checkpoints in checkpoints/")
    parser.add_argument("--trigger", default="30 seconds",
                        help='time between micro-batches, or "availableNow" to catch up and end')
    args = parser.parse_args(arguments)
    land_feeds(builder("land-feeds").getOrCreate(), args.source, LakeLayout(args.lake), trigger=args.trigger)


if __name__ == "__main__":
    main()
