"""Record-contract audits of feed messages.

Each message is checked against its feed's producer contract: the expected
keys (exact case), no unknown keys, and the JSON type of every value.  The
value is parsed once into Spark's VARIANT type, which keeps each field's
JSON type, so the checks are plain column expressions.  A value with
duplicate keys does not parse into VARIANT and counts as unparseable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.feeds import FEEDS, Feed
from fleetlake.functions.json_fields import EVENT_TIME_FORMAT, only_value, payload_text


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _type_ok(kind: Column, field: Column) -> Column:
    """Whether a non-null field value (a VARIANT) has the JSON type ``kind`` asks for:
    "integer", "number", "position" (two numbers), "timestamp" (readable as an
    event time: epoch seconds or text in the accepted form) or "string"."""
    def fits(t: Column) -> Column:
        is_int = (t == "BIGINT") | t.rlike(r"^DECIMAL\((19|[2-9][0-9]|3[0-8]),0\)$")
        is_number = is_int | t.startswith("DECIMAL") | (t == "DOUBLE")
        elems = F.try_variant_get(field, "$", "array<variant>")
        is_position = (t.rlike(r"^ARRAY<(BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))>$")
                       & (F.array_size(elems) == 2)
                       & ~F.exists(elems, lambda e: F.is_variant_null(e)))
        text = F.try_variant_get(field, "$", "string")
        is_time = (t == "BIGINT") | ((t == "STRING") & text.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d") & F.try_to_timestamp(
            text, F.lit(EVENT_TIME_FORMAT)).isNotNull())
        return (F.when(kind == "integer", is_int).when(kind == "number", is_number)
                .when(kind == "position", is_position).when(kind == "timestamp", is_time)
                .otherwise(t == "STRING"))

    return _once(F.schema_of_variant(field), fits)


def audit_feed_contract(messages: DataFrame, feeds: tuple[Feed, ...] = FEEDS) -> DataFrame:
    """Every message of the given feeds with its status and sorted problems.

    The log is read once; each message is checked against the key list of its
    topic.  The value is parsed once, into a VARIANT object viewed as a map
    from key to VARIANT value; keys, presence and JSON types all come from
    that map.  Status and problems come out of a one-element ``explode``, so
    a filter on the status does not repeat the whole check below it.
    """
    m = messages.where(F.col("topic").isin([f.topic for f in feeds]))
    text = payload_text("value")
    # As an array of one value: text after the value breaks it.
    values = F.try_variant_get(F.try_parse_json(only_value(text)), "$", "array<variant>")
    spec = F.coalesce(*[F.when(F.col("topic") == f.topic, _key_kinds(f)) for f in feeds])
    no_value = F.col("value").isNull() | (F.length("value") == 0)

    def check(obj: Column) -> Column:
        def problem(e: Column) -> Column:
            return _once(F.try_element_at(obj, e["k"]), lambda fld: (
                F.when(fld.isNull() | F.is_variant_null(fld), F.concat(F.lit("missing:"), e["k"]))
                .when(~_type_ok(e["kind"], fld), F.concat(F.lit("type:"), e["k"]))))

        found = F.array_compact(F.transform(spec, problem))
        unknown = F.transform(F.array_except(F.map_keys(obj), F.transform(spec, lambda e: e["k"])),
                              lambda k: F.concat(F.lit("unknown:"), k))
        return _once(F.array_sort(F.array_distinct(F.concat(found, unknown))), lambda problems: F.struct(
            F.when(F.array_size(problems) == 0, F.lit("valid")).otherwise(F.lit("invalid")).alias("status"),
            problems.alias("problems")))

    def unread(status: str) -> Column:
        return F.struct(F.lit(status).alias("status"), F.array().cast("array<string>").alias("problems"))

    obj = _once(values, lambda v: F.when(F.size(v) == 1, F.try_variant_get(
        F.get(v, F.lit(0)), "$", "map<string,variant>")))
    audited = F.when(no_value, unread("no_value")).otherwise(
        _once(obj, lambda o: F.when(o.isNull(), unread("unparseable")).otherwise(check(o))))
    return m.select("topic", "partition", "offset", "timestamp", "key", "value",
                    F.explode(F.array(audited)).alias("_a")).select(
        "topic", "partition", "offset", "timestamp", "key", "value", "_a.status", "_a.problems")


def _key_kinds(feed: Feed) -> Column:
    """The feed's expected keys, each with the JSON type its value must have."""
    kinds = dict(feed.key_types)
    return F.array(*[F.struct(F.lit(k).alias("k"), F.lit(kinds.get(k, "string")).alias("kind"))
                     for k in feed.producer_keys])


def payload_key_drift(messages: DataFrame) -> DataFrame:
    """Per topic, every JSON key sent, how often, and whether each profile reads it."""
    text = payload_text("value")
    keys = messages.select("topic", F.array_distinct(F.json_object_keys(text)).alias("_keys"))
    seen = (keys.where(F.col("_keys").isNotNull())
            .select("topic", F.explode("_keys").alias("json_key"))
            .groupBy("topic", "json_key").agg(F.count(F.lit(1)).alias("messages")))
    spark = messages.sparkSession
    declared_rows = []
    for f in FEEDS:
        declared = set(f.schema("declared").fieldNames())
        complete = set(f.schema("complete").fieldNames())
        for k in sorted(declared | complete):
            declared_rows.append((f.topic, k, k in declared, k in complete))
    known = spark.createDataFrame(declared_rows,
                                  "topic string, json_key string, in_declared boolean, "
                                  "in_complete boolean")
    # The known-field list is fixed by the feed definitions (a few dozen rows).
    j = seen.join(F.broadcast(known), ["topic", "json_key"], "full_outer")
    j = j.where(F.col("messages").isNotNull() | F.col("in_declared"))
    return j.select("topic", "json_key",
                    F.coalesce(F.col("messages"), F.lit(0)).cast("long").alias("messages"),
                    F.coalesce(F.col("in_declared"), F.lit(False)).alias("in_declared"),
                    F.coalesce(F.col("in_complete"), F.lit(False)).alias("in_complete"))
