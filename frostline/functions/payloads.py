"""The topic's wire format: one reading per message, as a UTF-8 JSON object."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StructType

from frostline.model import READING_COLUMNS, READING_SCHEMA


def payload_text(payload: Column) -> Column:
    """Cast a payload to a string. Unlike ``decode``, the cast does not fail on invalid UTF-8."""
    return payload.cast("string")


def encode_reading() -> Column:
    """Serialize the current row's five reading fields to a JSON payload with explicit nulls."""
    return F.to_json(F.struct(*READING_COLUMNS), {"ignoreNullFields": "false"}).cast(
        "binary"
    )


def decode_reading(payload: Column) -> Column:
    """Parse a payload into a struct of the five reading fields.

    A field that is missing or has the wrong type is null, and a payload that is not a single JSON
    object yields five nulls, so malformed messages cannot fail a job.
    """
    return decode_fields(payload, READING_SCHEMA)


def decode_fields(payload: Column, schema: str | StructType) -> Column:
    """Parse a payload like :func:`decode_reading`, using the given schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    text = payload_text(payload)
    if fractional_fields := [
        re.escape(f.name) for f in schema if isinstance(f.dataType, FractionalType)
    ]:
        # Spark would otherwise parse the strings "+INF" and "-INF" as numbers.
        inf_pattern = rf'("(?:{"|".join(fractional_fields)})"\s*:\s*)"[+-]INF"'
        sanitized = F.regexp_replace(text, inf_pattern, "$1null")
        text = F.when(text.contains('INF"'), sanitized).otherwise(text)
    return F.from_json(text, schema)


def inspect_reading(payload: Column) -> Column:
    """Parse a payload like :func:`decode_reading`, but keep ``value`` as a variant of its original
    type and add an ``is_object`` flag for whether the payload is a single JSON object.
    """
    # These types accept any JSON value, so only syntax errors produce a corrupt record.
    schema = READING_SCHEMA.replace("DOUBLE", "VARIANT") + ", unparsed STRING"
    parsed = F.from_json(
        payload_text(payload), schema, {"columnNameOfCorruptRecord": "unparsed"}
    )
    return F.transform(
        F.array(parsed),
        lambda record: F.struct(
            *(record[name].alias(name) for name in READING_COLUMNS),
            (record.isNotNull() & record["unparsed"].isNull()).alias("is_object"),
        ),
    )[0]


def payload_fields(payload: Column) -> Column:
    """Parse a payload's top-level fields into a map of variants; null if not a single object."""
    return F.from_json(payload_text(payload), "MAP<STRING, VARIANT>")


def json_type(field: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    spark_type = F.substring_index(F.schema_of_variant(field), "<", 1)
    return (
        F.when(field.isNull() | (spark_type == "VOID"), "null")
        .when(
            spark_type.isin("STRING", "BOOLEAN", "ARRAY", "OBJECT"), F.lower(spark_type)
        )
        .otherwise("number")
    )


def expand_struct(record: Column) -> Column:
    """Expand a struct into columns, evaluating it only once per row.

    With ``select("record.*")`` the optimizer inlines the expression into every downstream filter,
    so the payload would be reparsed for each. These filters are not pushed below a generator.
    """
    return F.inline_outer(F.array(record))
