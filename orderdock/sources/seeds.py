"""Read and write CSV seed files (RFC 4180, with a header) that round-trip any string losslessly."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so each file must be small enough for a single task.
_ROWS_PER_FILE = 1_000_000

# Spark's CSV reader drops NULs from quoted values, so they are escaped with a Unicode noncharacter.
# The escape character is itself escaped, so that data is never mistaken for an escape sequence.
_ESCAPE = chr(0xFDD0)
_ESCAPE_SEQUENCES = [(_ESCAPE, f"{_ESCAPE}esc"), (chr(0), f"{_ESCAPE}nul")]


def write_seeds(df: DataFrame, path: str) -> None:
    """Write seed files to a new folder, with nulls as empty fields and empty strings as ``""``."""
    writer = _apply_replacements(df, _ESCAPE_SEQUENCES).write
    writer.options(**_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_ROWS_PER_FILE).csv(
        path
    )


def read_seeds(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read seed files, failing if the header or a value doesn't match ``schema``.

    Spark reads any string equal to ``nullValue`` as null, even when quoted. Using a random sentinel
    ensures that only unquoted empty fields are read as null.
    """
    strict_options = {"mode": "FAILFAST", "enforceSchema": False, "multiLine": True}
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, **strict_options, nullValue=uuid4().hex
    )
    return _apply_replacements(
        reader.csv(path), [(new, old) for old, new in reversed(_ESCAPE_SEQUENCES)]
    )


def _apply_replacements(
    df: DataFrame, replacements: list[tuple[str, str]]
) -> DataFrame:
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    for old, new in replacements:
        df = df.withColumns(
            {name: F.replace(name, F.lit(old), F.lit(new)) for name in string_cols}
        )
    return df
