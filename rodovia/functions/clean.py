"""Value cleaning expressions. All are built-in Column expressions, so they stay in whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Substrings that mark a missing or non-finite id in API answers (case-sensitive).
NON_FINITE_MARKERS = ["inf", "NaN", "nan"]

_INTEGER_TEXT = r"^-?[0-9]+\z"
# A plain decimal literal: optional minus, digits, optional point with digits.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"


def stringify(df: DataFrame, null_text: str | None = None) -> DataFrame:
    """Cast every column to text. Nulls stay null unless ``null_text`` is given."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`").cast("string")
        if null_text is not None:
            c = F.coalesce(c, F.lit(null_text))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def nonfinite_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NaN and +/-infinity with null in floating columns (other columns are left alone)."""
    floating = (T.DoubleType, T.FloatType)
    names = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, floating)]
    out = df
    for n in names:
        if not isinstance(df.schema[n].dataType, floating):
            continue
        c = F.col(n)
        out = out.withColumn(n, F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c))
    return out


def sentinel_to_zero(c: Column) -> Column:
    """Text id that is null or contains a non-finite marker anywhere becomes the text '0'."""
    marker = None
    for m in NON_FINITE_MARKERS:
        hit = F.contains(c, F.lit(m))
        marker = hit if marker is None else (marker | hit)
    return F.when(c.isNull() | marker, F.lit("0")).otherwise(c)


def text_to_integer(c: Column) -> Column:
    """Text to bigint: integer text exactly (even beyond 2**53), other numbers via double truncated
    toward zero. Any other text raises under ANSI casting, failing the job as the loader should."""
    trimmed = F.trim(c)
    return (
        F.when(trimmed.rlike(_INTEGER_TEXT), trimmed.cast("long"))
        .otherwise(trimmed.cast("double").cast("long"))
    )


def clean_id(c: Column) -> Column:
    """Agency or user id as sent by the ticket API, to a 64-bit integer (markers and nulls give 0)."""
    return text_to_integer(sentinel_to_zero(c))


def parse_amount(c: Column) -> Column:
    """Monetary text to double: surrounding spaces ignored, null when null or not a plain number."""
    t = F.trim(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.cast("double"))


def cast_amount(c: Column) -> Column:
    """Monetary text to double (8-byte, never 4-byte float), spaces ignored; text that is not a
    number gives null instead of failing a whole table rebuild."""
    return F.trim(c).try_cast("double")
