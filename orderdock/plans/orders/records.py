"""Validation rules for the five required order fields, shared by all order jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderdock.functions import coerce, json
from orderdock.operators.validation import Field, validate

ORDER_RECORD = (
    Field("order_id", coerce.to_integer),
    Field("customer_id", coerce.to_integer),
    Field("status", coerce.to_text),
    Field("amount", coerce.to_amount, checks={"negative": coerce.is_not_negative}),
    Field("ordered_at", coerce.to_instant),
)


def judge_records(records: DataFrame) -> DataFrame:
    """Validate the VARIANT column ``record``, adding typed order fields and validation results."""
    return validate(records, "record", ORDER_RECORD)


def validate_messages(messages: DataFrame) -> DataFrame:
    """Parse and validate each topic message's JSON ``payload`` as an order. Supports streaming."""
    return judge_records(json.with_parsed_json(messages, "payload", "record"))
