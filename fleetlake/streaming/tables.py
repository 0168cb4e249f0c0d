"""Idempotent table writes from ``foreachBatch``.

A micro-batch can be retried after a failure with the same batch id.  Each
batch therefore writes to its own ``batch_id=<n>`` folder with overwrite,
so a retry replaces its own output and every batch lands exactly once.
Tables that hold a whole state (latest values, running counts) are written
as versions ``version=<n>``; readers take the newest complete version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.session import is_local_path, local_path


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
    r = spark.read
    if schema:
        r = r.schema(f"{schema}, batch_id long")
    return r.parquet(table).drop("batch_id")


def write_version(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table}/version={batch_id:012d}")


def list_dirs(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, complete) of the sub-folders of ``path``."""
    if is_local_path(path):
        import os
        base = local_path(path)
        if not os.path.isdir(base):
            return []
        return [(n, os.path.exists(os.path.join(base, n, "_SUCCESS")))
                for n in sorted(os.listdir(base)) if os.path.isdir(os.path.join(base, n))]
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hp):
        return []
    out = []
    for st in fs.listStatus(hp):
        if st.isDirectory():
            name = st.getPath().getName()
            out.append((name, fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))))
    return sorted(out)


def latest_version_path(spark: SparkSession, table: str) -> str | None:
    versions = [n for n, done in list_dirs(spark, table) if n.startswith("version=") and done]
    return f"{table}/{versions[-1]}" if versions else None


def read_before(spark: SparkSession, table: str, batch_id: int, schema: str) -> DataFrame:
    """The newest complete version from before a batch; a retried batch does not see its own."""
    versions = [n for n, done in list_dirs(spark, table)
                if n.startswith("version=") and done and int(n.split("=")[1]) < batch_id]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table}/{versions[-1]}")


def read_latest(spark: SparkSession, table: str, schema: str) -> DataFrame:
    path = latest_version_path(spark, table)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
