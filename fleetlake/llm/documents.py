"""Reading documents and walking their texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from fleetlake.sources.tables import read_table

#: ASCII white space, as a Java regular expression.
SPACES = r"[\x20\x09-\x0D]+"
#: A word: anything between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The table ``documents``: doc_id, text, lang, source, n_chars."""
    return read_table(spark, root, "documents")


def numbered_columns(docs: DataFrame, *wanted: str) -> tuple[DataFrame, list[str]]:
    """The table with its columns named by number, so that helper columns cannot clash with any of
    them, and the new names of ``wanted``.  ``toDF`` with the old names undoes it."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    return docs.toDF(*names), [names[docs.columns.index(c)] for c in wanted]


def whole_text(col: str | Column) -> Column:
    """The text, with NULL as the empty text."""
    col = F.col(col) if isinstance(col, str) else col
    return F.coalesce(col.cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other letter as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def one_spaced(text: Column) -> Column:
    """Each run of white space as a single space."""
    return F.regexp_replace(text, SPACES, " ")


def count_words(text: Column) -> Column:
    """Number of words between ASCII white space."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def map_texts(docs: DataFrame, keep: dict[str, str], text_col: str,
              make: Callable[[], Callable[[bytes], Iterable[tuple]]], schema: str) -> DataFrame:
    """Apply a Python function to every whole text, in Arrow batches.

    ``keep`` names the columns to carry along (output name to input name).
    ``make`` runs once per task and returns the function; that function gets
    the UTF-8 bytes of a text (empty for NULL) and yields any number of
    tuples with the columns of ``schema``.  Only the named columns are read,
    so other columns of ``docs`` cannot clash.
    """
    source = docs.select(*[F.col(c).alias(f"k{i}") for i, c in enumerate(keep.values())],
                         F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    kept = [T.StructField(name, source.schema[i].dataType) for i, name in enumerate(keep)]
    added = T.StructType.fromDDL(schema).fields
    out = T.StructType(kept + added)
    arrow = to_arrow_schema(out)
    n = len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = make()
        for batch in batches:
            rows: list[tuple] = []
            at: list[int] = []
            for i, text in enumerate(batch.column(n)):
                for row in each(text.as_py()):
                    rows.append(row)
                    at.append(i)
            take = pa.array(at, pa.int64())
            columns = [batch.column(k).take(take).cast(arrow.field(k).type) for k in range(n)]
            made = zip(*rows) if rows else [()] * len(added)
            columns += [pa.array(list(values), arrow.field(n + k).type) for k, values in enumerate(made)]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return source.mapInArrow(run, out)


def map_batches(docs: DataFrame, keep: dict[str, str], text_col: str,
                make: Callable[[], Callable[[list[bytes]], Iterable[Iterable]]], schema: str, rows: int = 512) -> DataFrame:
    """Apply a Python function to whole texts, up to ``rows`` at a time.

    Like ``map_texts``, but the function gets a list of texts and returns the
    columns of ``schema``, one value per text in each.
    """
    source = docs.select(*[F.col(c).alias(f"k{i}") for i, c in enumerate(keep.values())],
                         F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    out = T.StructType([T.StructField(name, source.schema[i].dataType) for i, name in enumerate(keep)]
                       + T.StructType.fromDDL(schema).fields)
    arrow, n = to_arrow_schema(out), len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = make()
        for batch in batches:
            for i in range(0, batch.num_rows, rows):
                part = batch.slice(i, rows)
                made = each(part.column(n).to_pylist())
                columns = [part.column(k).cast(arrow.field(k).type) for k in range(n)]
                columns += [pa.array(values, arrow.field(n + k).type) for k, values in enumerate(made)]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return source.mapInArrow(run, out)


def bounded_sample(rows: DataFrame, most: int, id_col: str = "doc_id") -> DataFrame:
    """At most ``most`` rows, chosen by a hash of the id: the same ones on every run."""
    return rows.orderBy(F.xxhash64(id_col), id_col).limit(most)
