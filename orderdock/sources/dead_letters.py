"""Dead-letter storage: rejected records in append-only JSON Lines files, partitioned by run day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderdock.functions import json
from orderdock.sources.files import Folder


def dead_letter_line_sql(record_expr: str, error_expr: str) -> str:
    """Build SQL for a ``{"row": ..., "error": ...}`` line, nesting the record as unquoted JSON."""
    error_member = f"substring(to_json(named_struct('error', {error_expr})), 2)"
    return f"""concat('{{"row":', {record_expr}, ',', {error_member})"""


def append_dead_letters(rejects: DataFrame, path: str) -> None:
    """Append one line per (run_day, record, error) row. Existing files are never modified."""
    lines = rejects.selectExpr(
        "run_day", f"{dead_letter_line_sql('record', 'error')} AS line_text"
    )
    lines.hint("rebalance", "run_day").write.mode("append").partitionBy("run_day").text(
        path
    )


def read_dead_letters(spark: SparkSession, path: str) -> DataFrame:
    """Read all dead-letter lines under ``path`` as (run_day, line_text)."""
    if not Folder(spark, path).has_match("run_day=*"):
        return spark.range(0).selectExpr(
            "date(NULL) AS run_day", "string(NULL) AS line_text"
        )
    lines = spark.read.schema("line_text string, run_day date").text(path)
    return lines.select("run_day", "line_text")


def parse_dead_letters(lines: DataFrame) -> DataFrame:
    """Add a ``readable`` flag and, for readable lines, the rejected ``record`` and its ``error``.

    A line is readable if it is a JSON object with a string ``error`` and any ``row``, even null.
    """
    return (
        json.with_parsed_json(lines, "line_text", "_letter")
        .selectExpr(
            *lines.columns,
            f"{json.member('_letter', 'row')} AS _record",
            f"{json.string_value(json.member('_letter', 'error'))} AS _error",
        )
        .selectExpr(
            *lines.columns,
            "_record IS NOT NULL AND _error IS NOT NULL AS readable",
            "IF(_error IS NOT NULL, _record, NULL) AS record",
            "IF(_record IS NOT NULL, _error, NULL) AS error",
        )
    )
