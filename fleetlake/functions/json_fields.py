"""Parsing of feed payloads.

The rules (one message always gives one row):

* the value is read as UTF-8 JSON; NULL, empty, broken or non-object values
  give a row of all NULLs;
* keys match columns exactly, case included, and other keys are ignored;
* a field is NULL when its key is missing, its value is JSON null or of the
  wrong JSON type; string columns take a string as sent and any other JSON
  value as its compact JSON text; float columns take any number, narrowed
  to 32 bits; int columns take integers only; no string converts to a
  number (strict JSON, so ``NaN`` is not a number either);
* ``timestamp`` is ISO-8601 date-time text (``T`` or one space, optional
  fraction of up to six digits, optional ``Z`` or offset); offset-free text
  is read in the source zone (UTC by default); a JSON integer is epoch
  seconds; any other text is NULL.

All of it is Spark's own ``from_json`` with strict options, so parsing runs
inside the JVM and the schema is pruned to the columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# Accepted event-time text: date, 'T' or a space, time with seconds, an
# optional fraction of one to six digits and an optional offset or 'Z'.
EVENT_TIME_FORMAT = "yyyy-MM-dd['T'][' ']HH:mm:ss[.SSSSSS][XXX]"


def parse_options(source_zone: str = "UTC") -> dict[str, str]:
    return {
        "timestampFormat": EVENT_TIME_FORMAT,
        "enableDateTimeParsingFallback": "false",
        "allowNonNumericNumbers": "false",
        "allowSingleQuotes": "false",
        "timeZone": source_zone,
        "mode": "PERMISSIVE",
    }


def payload_text(value: Column | str = "value") -> Column:
    """The message value as text (the broker stores bytes)."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


# Event times that the format above would take although date and time have
# nothing, or two characters, between them; and where they may stand in a message.
BAD_SEPARATOR = r"\d{4}-\d{2}-\d{2}(T |\d)"
BAD_TIME = rf'"timestamp"\s*:\s*"{BAD_SEPARATOR}'


def only_value(text: Column) -> Column:
    """The text as a JSON array, which is broken if anything follows the value."""
    return F.when(F.is_valid_utf8(text), F.concat(F.lit("["), text, F.lit("]")))


def parse_payload(value: Column | str, schema: StructType | str,
                  source_zone: str = "UTC") -> Column:
    """Parse a JSON payload into a struct under ``schema``."""
    text = payload_text(value)
    schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    values = F.from_json(only_value(text), ArrayType(schema), parse_options(source_zone))

    def checked(record: Column) -> Column:
        if "timestamp" not in schema.fieldNames():
            return record
        # A message may hold such a time in a nested object too; only then is the record's own looked up.
        own = F.get_json_object(text, "$.timestamp")
        good = ~text.rlike(BAD_TIME) | ~own.rlike(rf"\A{BAD_SEPARATOR}")
        return record.withField("timestamp", F.when(good, record["timestamp"]))

    # The lambda binds the parsed array, so it is parsed once.
    return F.get(F.transform(F.array(values), lambda v: F.when(F.size(v) == 1, checked(F.get(v, F.lit(0))))), F.lit(0))


def decode_position(location: Column | str) -> tuple[Column, Column]:
    """Latitude and longitude from location text such as ``[14.5,121.2]``.

    Both are NULL unless the text is a JSON array of numbers or nulls; then
    they are its first and second elements, NULL where absent or null.
    """
    loc = F.col(location) if isinstance(location, str) else location
    arr = F.from_json(loc, "array<double>", {"allowNonNumericNumbers": "false"})
    return F.try_element_at(arr, F.lit(1)), F.try_element_at(arr, F.lit(2))
