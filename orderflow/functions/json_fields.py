"""Reading fields out of JSON event values.

Rules (the "envelope rules"): a value that is null, empty, not valid JSON or
not a JSON object yields null for every field. A field is read at the top level
by exact, case-sensitive name; a missing or JSON-null field is null, a string
gives its exact text, a number, object or array gives its JSON text. When a
name occurs twice in one object, the first occurrence counts.

Each value is parsed once into a map of its top-level names (``from_json``
with a ``map<string,string>`` schema). The map keeps every entry in document
order, repeated names included, and a lookup returns the first entry of a
name, so the first occurrence counts without a second parse. Values that are
not JSON objects give a null map. Within one projection Spark evaluates the
shared parse once for all fields; a filter pushed below it parses each value
once more only for the rows that pass.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.schemas import AMOUNT_TYPE, PAYLOAD_TYPES

# A plain decimal number: optional minus sign, digits, optional fraction.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
EXPONENT = r"^-?[0-9.]+[eE][+-]?[0-9]+$"
PLAIN_INTEGER = r"^-?[0-9]+$"
# A date, a time of day and perhaps an offset from UTC: less would be completed
# with today's date or midnight, and a region name isn't ISO-8601.
FULL_TIME = (r"^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[T ][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}(\.[0-9]{1,9})?)?"
             r"\s*(Z|[+-][0-9]{1,2}(:?[0-9]{2})?)?\s*$")


def value_text(value: Column | str = "value") -> Column:
    """The value bytes decoded as UTF-8 text."""
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("string")


FIELD_MAP = "map<string,string>"
VARIANT_MAP = "map<string,variant>"  # keeps what kind of value each one is
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END_MARK = "end of value"


def field_map(text: Column, kind: str = FIELD_MAP) -> Column:
    """The top-level names and values of a JSON object (values as JSON text, or variants); null otherwise.

    The text is read as the first of two elements of an array, of which the
    second is a mark. Anything after the object, even text that closes the array
    itself, moves or removes the mark and makes the value invalid.
    """
    mark = f',{{"{END_MARK}":"0"}}]'
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(mark)), f"array<{kind}>", STRICT)
    whole = (F.size(elements) == 2) & elements[1][END_MARK].isNotNull()
    return F.when(F.is_valid_utf8(text) & whole, elements[0])


def value_kind(value: Column) -> Column:
    """string, number, boolean, null, object or array, from a JSON value held as a variant."""
    schema = F.schema_of_variant(value)
    return (F.when(schema == "STRING", "string").when(schema == "BOOLEAN", "boolean")
            .when(schema == "VOID", "null").when(schema.startswith("OBJECT"), "object")
            .when(schema.startswith("ARRAY"), "array").otherwise("number"))


def with_json_fields(df: DataFrame, text: str, fields: Iterable[str],
                     names: Iterable[str] | None = None) -> DataFrame:
    """Add one string column per JSON field of the text column ``text``."""
    fields = list(fields)
    names = list(names) if names is not None else fields
    parsed = field_map(F.col(text))
    keep = [c for c in df.columns if c not in names]
    return df.select(*keep, *[parsed.getItem(f).alias(n) for f, n in zip(fields, names)])


def decimal_field(name: str, raw: Column, text: Column) -> Column:
    """A decimal of payload field ``name`` out of the value ``text``.

    The map of names writes numbers from ten million on with an exponent and
    may round them. Such a value is looked up again as a variant, which keeps
    its digits and tells a number from a string.
    """
    plain = F.trim(raw)
    exact = field_map(text, VARIANT_MAP)[name]
    number = F.when(value_kind(exact) == "number", F.try_variant_get(exact, "$", AMOUNT_TYPE.simpleString()))
    return F.when(plain.rlike(PLAIN_DECIMAL), plain.try_cast(AMOUNT_TYPE)).when(raw.rlike(EXPONENT), number)


def typed_field(name: str, raw: Column, text: Column) -> Column:
    """Convert the raw text of payload field ``name`` of the value ``text`` to its declared type.

    Times are ISO-8601 text in either the microsecond ``+00:00`` or the
    millisecond ``Z`` form; text that is not a timestamp gives null rather than
    failing the job. ``quantity`` must be an integer and ``amount`` a JSON
    number, or a string holding a plain decimal number, that fits
    DECIMAL(12,2); anything else is null.
    """
    kind = PAYLOAD_TYPES.get(name, T.StringType())
    if isinstance(kind, T.TimestampType):
        return F.when(raw.rlike(FULL_TIME), F.try_to_timestamp(raw))
    if isinstance(kind, T.IntegerType):
        return F.when(raw.rlike(PLAIN_INTEGER), raw.try_cast(T.IntegerType()))
    if isinstance(kind, T.DecimalType):
        return decimal_field(name, raw, text)
    return raw


def decode_fields(df: DataFrame, fields: Iterable[str], value: str = "value") -> DataFrame:
    """Add typed payload columns read from the record value (one parse per row)."""
    fields = list(fields)
    text = "__value_text"
    with_text = df.withColumn(text, value_text(value))
    raw_names = [f"__raw_{f}" for f in fields]
    parsed = with_json_fields(with_text, text, fields, raw_names)
    typed = [typed_field(f, F.col(r), F.col(text)).alias(f) for f, r in zip(fields, raw_names)]
    keep = [c for c in df.columns if c not in fields]
    return parsed.select(*keep, *typed)
