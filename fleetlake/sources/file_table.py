"""Tables whose Parquet files can be replaced while others read and append.

A manifest lists which files a table consists of.  Each change writes new
files first and then the next version of the manifest; readers take the newest
complete version, so they see the files before or after a change, never both.
Replaced files stay on disk but are not read any more.

A table may have an *inbox*: a folder that a streaming query appends to.  Files
that the query has committed belong to the table from that moment, until a
change replaces them; the query needs to know nothing about it.

One change at a time: two jobs that change one table at once would lose one of
the changes.  Appending to an inbox is no change.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.streaming.tables import latest_version_path, list_dirs, write_version

MANIFEST = "name string, live boolean, profile string, current string"


def _name(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def _matching(table: DataFrame, rows: Column | DataFrame, wanted: bool) -> DataFrame:
    """The rows that match a condition or a table of keys, or all others."""
    if isinstance(rows, DataFrame):
        return table.join(rows, rows.columns, "left_semi" if wanted else "left_anti").select(table.columns)
    return table.where(F.coalesce(rows, F.lit(False)) == wanted)


class FileTable:
    """A table under ``root``; ``schemas`` has its columns by profile, the first being that of a new table."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType], inbox: str | None = None) -> None:
        self.spark, self.root, self.schemas, self.inbox = spark, root, schemas, inbox

    def _manifest(self) -> tuple[str, dict[str, tuple[bool, str]]]:
        """The table's profile, and for each listed file whether it is live and its profile."""
        path = latest_version_path(self.spark, f"{self.root}/manifest")
        rows = self.spark.read.schema(MANIFEST).parquet(path).collect() if path else []
        current = rows[0].current if rows else next(iter(self.schemas))
        return current, {r.name: (r.live, r.profile) for r in rows}

    @property
    def profile(self) -> str:
        return self._manifest()[0]

    def _on_disk(self) -> dict[str, tuple[str, int]]:
        """Path and size of every data file, by name."""
        found = {}
        for place in filter(None, (self.inbox and f"{self.inbox}/*.parquet", f"{self.root}/files/*/*.parquet")):
            try:  # a pattern, because Spark would list a folder as its streaming query left it
                files = self.spark.read.format("binaryFile").load(place).select("path", "length")
            except AnalysisException as e:
                if e.getCondition() != "PATH_NOT_FOUND":
                    raise
                continue
            found |= {_name(r.path): (r.path, r.length) for r in files.collect()}
        return found

    def _committed(self) -> set[str]:
        """Names of the files that the streaming query has committed to the inbox."""
        if not self.inbox or not any(n == "_spark_metadata" for n, _ in list_dirs(self.spark, self.inbox)):
            return set()
        landed = self.spark.read.schema(next(iter(self.schemas.values()))).parquet(self.inbox)
        return set(map(_name, landed.inputFiles()))

    def files(self) -> dict[str, int]:
        """Size in bytes of each file that a reader of the table reads now, by path."""
        committed = self._committed()  # first: a file that lands meanwhile waits for the next look
        listed, disk = self._manifest()[1], self._on_disk()
        return {path: size for name, (path, size) in disk.items()
                if (listed[name][0] if name in listed else name in committed)}

    def read(self, files: Iterable[str] | None = None) -> DataFrame:
        """The table, or only some of its files."""
        schema = self.schemas[self.profile]
        files = list(self.files() if files is None else files)
        return self.spark.read.schema(schema).parquet(*files) if files else self.spark.createDataFrame([], schema)

    def replace(self, old: Iterable[str], rows: DataFrame, profile: str | None = None) -> None:
        """Put ``rows`` in the place of some files; with ``profile``, in the place of all, under its columns."""
        current, listed = self._manifest()
        folder = f"{self.root}/files/{uuid.uuid4().hex}"
        rows.write.parquet(folder)
        if profile:  # what failed batches left behind has the old columns too
            old, listed = self._on_disk(), {n: (False, p) for n, (_, p) in listed.items()}
        new = {_name(p) for p in self.spark.read.schema(rows.schema).parquet(folder).inputFiles()}
        listed |= {n: (False, listed.get(n, (None, current))[1]) for n in map(_name, old) if n not in new}
        current = profile or current
        listed |= {n: (True, current) for n in new}
        versions = [int(n.split("=")[1]) for n, _ in list_dirs(self.spark, f"{self.root}/manifest") if n.startswith("version=")]
        write_version(self.spark.createDataFrame([(n, *entry, current) for n, entry in listed.items()], MANIFEST).coalesce(1),
                      f"{self.root}/manifest", max(versions, default=-1) + 1)

    def files_with(self, rows: Column | DataFrame) -> list[str]:
        """The live files that hold such rows (see ``erase``)."""
        return self._holding(list(self.files()), self.schemas[self.profile], rows)

    def _holding(self, files: list[str], schema: StructType, rows: Column | DataFrame) -> list[str]:
        if not files:
            return []
        table = self.spark.read.schema(schema).parquet(*files).select("*", F.col("_metadata.file_path").alias("file_path"))
        return [r[0] for r in _matching(table, rows, True).select("file_path").distinct().collect()]

    def erase(self, gone: Column | DataFrame) -> None:
        """Take rows out of every data file, replaced and uncommitted ones included.

        ``gone`` is a condition, or a table of keys named as the columns they match.
        Each file that holds such rows is overwritten by a copy without them
        under the same name, so manifests and the inbox's query stay right.  A
        stop leaves whole files; running it again does the rest.
        """
        current, listed = self._manifest()
        disk = self._on_disk()
        for profile, schema in self.schemas.items():
            files = [path for name, (path, _) in disk.items() if listed.get(name, (None, current))[1] == profile]
            if hit := self._holding(files, schema, gone):
                self._overwrite(hit, schema, gone)

    def _overwrite(self, hit: list[str], schema: StructType, gone: Column | DataFrame) -> None:
        work = f"{self.root}/erasing/{uuid.uuid4().hex}"
        rows = self.spark.read.schema(schema).parquet(*hit).select("*", F.col("_metadata.file_name").alias("file_name"))
        # All rows of one file go to one task, which writes them as one file again.
        _matching(rows, gone, False).repartition("file_name").write.partitionBy("file_name").parquet(f"{work}/left")
        self.spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{work}/none")
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        hadoop = jvm.org.apache.hadoop.fs
        base = hadoop.Path(work)
        fs = base.getFileSystem(conf)
        context = hadoop.FileContext.getFileContext(fs.getUri(), conf)
        overwrite = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        overwrite[0] = hadoop.Options.Rename.OVERWRITE
        for path in hit:
            part = fs.globStatus(hadoop.Path(f"{work}/left/file_name={_name(path)}/part-*"))
            if part:
                context.rename(fs.makeQualified(part[0].getPath()), hadoop.Path(path), overwrite)
            else:  # no row is left
                none = fs.globStatus(hadoop.Path(f"{work}/none/part-*"))[0].getPath()
                hadoop.FileUtil.copy(fs, none, fs, hadoop.Path(path), False, True, conf)
        fs.delete(base, True)
