"""An object store for camera images: one object per key, with content type.

Objects are rows of a Parquet table (object_key, content, content_type, url).
An upload adds files of its own and rewrites only the files that hold objects
of the same keys, so reruns and later uploads are safe.  ``export_files``
additionally writes one file per object for stores that serve plain files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from fleetlake.session import is_local_path, local_path
from fleetlake.sources.file_table import FileTable
from fleetlake.sources.staging import stage

OBJECTS = StructType([StructField("object_key", StringType()), StructField("content", BinaryType()),
                      StructField("content_type", StringType()), StructField("url", StringType())])


def object_table(spark: SparkSession, target: str) -> FileTable:
    return FileTable(spark, target, {"objects": OBJECTS})


def store_objects(objects: DataFrame, target: str) -> None:
    """Add the objects to the store; they replace stored ones of equal key."""
    table = object_table(objects.sparkSession, target)
    objects = objects.select(*OBJECTS.fieldNames())
    if not table.files():
        table.replace([], objects)
        return
    objects = stage(objects, "new-objects")
    keys = objects.select("object_key")
    shared = table.files_with(keys)
    table.replace(shared, objects.unionAll(table.read(shared).join(keys, "object_key", "left_anti").select(objects.columns)))


def read_objects(spark: SparkSession, target: str) -> DataFrame:
    return object_table(spark, target).read()


def export_files(objects: DataFrame, folder: str) -> None:
    """Write every object's content to ``folder/<object_key>`` (local or mounted paths)."""
    if not is_local_path(folder):
        raise ValueError("file export needs a local or mounted folder")
    base = local_path(folder)

    def write_partition(rows):
        os.makedirs(base, exist_ok=True)
        for row in rows:
            path = os.path.join(base, row["object_key"])
            tmp = path + ".part"
            with open(tmp, "wb") as fh:
                fh.write(bytes(row["content"]))
            os.replace(tmp, path)

    objects.select("object_key", "content").foreachPartition(write_partition)
