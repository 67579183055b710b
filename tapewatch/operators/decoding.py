"""Decode raw messages into typed records and rejects. Supports batch and streaming DataFrames."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.payloads import (
    parse_json_object,
    parse_price,
    parse_time,
    quote_numbers,
    extract_raw_members,
    to_payload,
    get_raw_non_string_value,
)
from tapewatch.schemas import ALERT, NOTIFICATION_SCHEMA, TEXT, RecordType, columns


def _with_computed_once(rows: DataFrame, **values: Column) -> DataFrame:
    """Add columns through a generator so that predicate pushdown can't evaluate them again."""
    aliased = [value.alias(name) for name, value in values.items()]
    return rows.select("*", F.inline(F.array(F.struct(*aliased))))


def _with_raw_members(
    rows: DataFrame, json_column: str, field_names: Sequence[str], suspect: str
) -> DataFrame:
    """Add the raw ``_members`` where the first character of an ``_object`` field matches ``suspect``.

    They are also extracted if the JSON has a Unicode-escaped letter, which may be in a field name.
    """
    first_chars = F.concat_ws(
        "", *[F.substring(f"_object.{name}", 1, 1) for name in field_names]
    )
    has_escaped_letter = F.col(json_column).contains("\\u00") & F.col(
        json_column
    ).rlike(r"\\u00[5-7]")
    needs_raw_members = first_chars.rlike(suspect) | has_escaped_letter
    members = F.when(
        F.col("_object").isNotNull() & needs_raw_members,
        extract_raw_members(F.col(json_column)),
    )
    return _with_computed_once(rows, _members=members)


def decode(
    messages: DataFrame,
    record_type: RecordType,
    key: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse messages into typed fields. Invalid ones get a ``reason`` and their ``payload`` instead.

    The reasons, in order of precedence, are ``empty``, ``not_object``, ``bad_price``, ``bad_time``
    and ``missing_key``. Missing and null fields are allowed unless they belong to ``key``. An alert
    with an invalid timestamp should still be delivered, so it stays valid with a null timestamp.
    The columns in ``keep`` are passed through.
    """
    json_text = quote_numbers(F.col("payload"), record_type.fields)
    schema = columns(**dict.fromkeys(record_type.fields, TEXT))
    parsed = _with_computed_once(
        messages.withColumn("_text", json_text),
        _object=parse_json_object(F.col("_text"), schema),
    )
    parsed = _with_raw_members(parsed, "payload", record_type.fields, suspect=r"[{\[]")

    raw_values = {
        name: F.coalesce(
            get_raw_non_string_value(F.col("_members"), name), f"_object.{name}"
        )
        for name in record_type.fields
    }
    values = raw_values | {
        name: parse_price(raw_values[name]) for name in record_type.price_columns
    }
    values[record_type.time_column] = parse_time(raw_values[record_type.time_column])

    error_codes = dict.fromkeys(record_type.price_columns, "bad_price")
    if record_type != ALERT:
        error_codes[record_type.time_column] = "bad_time"
    reason = F.when(F.coalesce("payload", F.lit("")) == "", "empty")
    reason = reason.when(F.col("_object").isNull(), "not_object")
    for name, error_code in error_codes.items():
        reason = reason.when(
            F.col(name).isNull() & F.col(f"_object.{name}").isNotNull(), error_code
        )
    for name in key:
        reason = reason.when(F.col(name).isNull(), "missing_key")

    validated = _with_computed_once(parsed, **values).withColumn("reason", reason)
    is_valid = F.col("reason").isNull()
    field_columns = [
        F.when(is_valid, F.col(name)).alias(name) for name in record_type.fields
    ]
    rejected_payload = F.when(~is_valid, F.col("payload")).alias("payload")
    return validated.select(
        *keep, "msg_offset", *field_columns, "arrived_at", "reason", rejected_payload
    )


def readable(decoded: DataFrame, record_type: RecordType) -> DataFrame:
    """Return the valid messages in the schema of the record type's stored table."""
    valid = decoded.filter(F.col("reason").isNull())
    return valid.select("msg_offset", *record_type.fields, "arrived_at")


def rejects(decoded: DataFrame, record_type: RecordType) -> DataFrame:
    """Return the invalid messages in the quarantine table schema."""
    return decoded.filter(F.col("reason").isNotNull()).select(
        F.lit(record_type.raw_table).alias("log_name"),
        "msg_offset",
        "reason",
        "payload",
    )


def find_null_key_rejects(
    rows: DataFrame, record_type: RecordType, key: Sequence[str]
) -> DataFrame:
    """Return decoded rows with a null in any ``key`` field, in the same schema as ``rejects``."""
    has_null_key = reduce(or_, [F.col(name).isNull() for name in key])
    return rows.filter(has_null_key).select(
        F.lit(record_type.table).alias("log_name"),
        "msg_offset",
        F.lit("missing_key").alias("reason"),
        to_payload(record_type.fields).alias("payload"),
    )


def decode_requests(requests: DataFrame) -> DataFrame:
    """Parse the notification in each request's ``body`` and add ``bad_fields`` if it is invalid.

    All four fields must be JSON strings; ``bad_fields`` lists those that aren't.
    """
    field_names = NOTIFICATION_SCHEMA.fieldNames()
    schema = columns(**dict.fromkeys(field_names, TEXT))
    parsed = _with_computed_once(
        requests, _object=parse_json_object(F.col("body"), schema)
    )
    parsed = _with_raw_members(parsed, "body", field_names, suspect=r'[-\d{\[tf"]')

    def get_string_or_null(name: str) -> Column:
        is_string = get_raw_non_string_value(F.col("_members"), name).isNull()
        return F.when(is_string, F.col("_object")[name])

    string_values = {name: get_string_or_null(name) for name in field_names}
    bad_fields = F.concat_ws(
        ",", *[F.when(F.col(name).isNull(), name) for name in field_names]
    )
    return (
        _with_computed_once(parsed, **string_values)
        .withColumn("bad_fields", F.nullif(bad_fields, F.lit("")))
        .drop("_object")
    )
