"""End-of-input markers for bounded runs of event-time streams.

Append-mode windows and event-time timeouts fire only when the watermark
passes them.  When a bounded input has been read completely, nothing moves
the watermark any more, so the last windows would stay open.  A job that
must finish therefore reads a second, tiny stream from a control folder it
owns, unions it with its data, and, once the data is read, writes one
marker row there.  Its event time moves the watermark exactly to the end of
the last open window and no further, so a later run of the same job still
takes messages that come after that window.  Only a caller who knows that the
input has ended should close windows: messages for them that come later are
dropped.  Marker rows are not filtered
out before the watermark (a filter on another column would be pushed below
it); aggregates leave them out of their counts by the flag.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

END_FLAG = "_end_of_input"


def real_rows() -> Column:
    """Number of rows that are not markers."""
    return F.count(F.when(~F.col(END_FLAG), True))


class InputEnd:
    """A control stream with the data's schema plus an end-of-input flag."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType,
                 time_column: str = "timestamp") -> None:
        self.spark = spark
        self.folder = folder
        self.time_column = time_column
        self.schema = StructType([StructField(f.name, f.dataType, True) for f in schema.fields] +
                                 [StructField(END_FLAG, BooleanType(), True)])

    def attach(self, data: DataFrame) -> DataFrame:
        """``data`` (flag false) unioned with the control stream."""
        control = self.spark.readStream.schema(self.schema).parquet(self.folder)
        return data.withColumn(END_FLAG, F.lit(False)).unionByName(control)

    def mark(self, at: dt.datetime) -> None:
        """Write a marker row at event time ``at``; it moves the watermark there, less its delay."""
        values = {f.name: None for f in self.schema.fields}
        values[self.time_column] = at
        values[END_FLAG] = True
        row = tuple(values[f.name] for f in self.schema.fields)
        self.spark.createDataFrame([row], self.schema).write.mode("append").parquet(self.folder)

    def prepare(self) -> None:
        """Create the (empty) control folder so the stream can start."""
        self.spark.createDataFrame([], self.schema).write.mode("append").parquet(self.folder)
