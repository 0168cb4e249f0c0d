"""Starting and supervising streaming queries.

Every job here runs either continuously (a processing-time trigger) or as a
bounded catch-up (``availableNow``).  All queries of a job are supervised
together: if any fails, the others are stopped and the failure is raised,
so one broken feed cannot go unnoticed while the rest keep running.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def state_partitions(spark: SparkSession, n: int | None = None) -> Iterator[int]:
    """Start stateful queries with ``n`` state partitions.

    A stateful query keeps the number of its first start for good.  On a
    cluster the default is the session's shuffle partitions, however few
    executors are up at that moment.  In local mode, where the cores are
    fixed, more partitions than cores only cost time.  The session setting is
    restored afterwards.
    """
    old = spark.conf.get(SHUFFLE_PARTITIONS)
    if n is None:
        n = int(old)
        if re.fullmatch(r"local(\[[^,\]]*(,[^\]]*)?\])?", spark.sparkContext.master):
            n = min(n, spark.sparkContext.defaultParallelism)
    spark.conf.set(SHUFFLE_PARTITIONS, str(n))
    try:
        yield n
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, old)


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``None`` or "availableNow": process what is there, then stop; else an interval."""
    if trigger in (None, "availableNow"):
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def run_to_end(queries: Sequence[StreamingQuery]) -> None:
    """Wait until every query has ended; the first failure stops the others and is raised.

    All queries are polled in turn, so with continuous queries, which never
    end by themselves, a failure of any of them is noticed within seconds.
    """
    try:
        waiting = list(queries)
        while waiting:
            # awaitTermination raises the error of a query that failed.
            waiting = [q for q in waiting if not q.awaitTermination(0.5)]
    finally:
        stop_all(queries)


def stop_all(queries: Sequence[StreamingQuery]) -> None:
    """Stop every query still running, even if stopping one of them fails."""
    errors = []
    for q in queries:
        try:
            if q.isActive:
                q.stop()
        except Exception as err:
            errors.append(err)
    if errors:
        raise errors[0]
