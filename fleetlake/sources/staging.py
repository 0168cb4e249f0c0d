"""Staging shared intermediates as written tables.

When one expensive intermediate (parsed pings, count tables) feeds several
branches of a plan, Spark recomputes it for each branch.  ``stage`` writes
it once as Parquet to a fresh folder under the shared work folder
(``spark.checkpoint.dir``) and returns a DataFrame reading it back: every
branch reads the same files, the lineage is cut, and a lost executor only
costs re-reading a file, not re-parsing the log.

The returned DataFrames read those files when they run.  Wrap a run in
``staging_area`` to delete what it staged once its results are written.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fleetlake.session import new_run_dir


# Folders staged within the areas now open, innermost last.
_areas: list[list[str]] = []


@contextmanager
def staging_area(spark: SparkSession) -> Iterator[None]:
    """Delete at the end every folder that ``stage`` wrote inside the block."""
    made: list[str] = []
    _areas.append(made)
    try:
        yield
    finally:
        _areas.remove(made)
        for folder in made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once and return the written table (a batch DataFrame)."""
    spark = df.sparkSession
    path = new_run_dir(spark, f"stage-{label}")
    if _areas:
        _areas[-1].append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)
