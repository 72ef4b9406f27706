"""General relational operators: keyed joins, grouped counts and means, top-k, widening, text export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

JOIN_KINDS = {"left": "left", "right": "right", "inner": "inner", "full": "full"}


def join_on_key(left: DataFrame, right: DataFrame, key: str, how: str) -> DataFrame:
    """Equi-join on one same-named column, keeping a single key column.

    ``how`` is ``left``, ``right``, ``inner`` or ``full``; the key of an
    outer join is the non-null key of either side.  Unknown kinds raise.
    """
    if how not in JOIN_KINDS:
        raise ValueError(f"unknown join kind {how!r}; expected one of {sorted(JOIN_KINDS)}")
    return left.join(right, key, JOIN_KINDS[how])


def count_by_keys(df: DataFrame, keys: list[str], counted: str) -> DataFrame:
    """Per group: ``total`` non-null values of ``counted`` and ``rows`` of the group."""
    return df.groupBy(*keys).agg(F.count(counted).alias("total"), F.count(F.lit(1)).alias("rows"))


def top_by(df: DataFrame, value: str, keys: list[str], k: int) -> DataFrame:
    """First ``k`` rows by ``value`` descending, ties by ``keys`` ascending (a distributed top-k)."""
    return df.orderBy(F.desc(value), *keys).limit(k)


def ints_to_double(df: DataFrame) -> DataFrame:
    """Cast every 32-bit integer column to double in one projection.

    Column order and column metadata are kept; other types, including
    64-bit integers, pass through unchanged.
    """
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.IntegerType):
            cols.append(F.col(field.name).cast("double").alias(field.name, metadata=field.metadata))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


# Options for delimited text: commas, quotes doubled inside quoted fields,
# values written exactly (no whitespace trimming), nulls as empty fields.
CSV_TEXT_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def to_csv_lines(df: DataFrame) -> DataFrame:
    """One comma-separated text line per row in column ``value``, in column order."""
    return df.select(F.to_csv(F.struct(*df.columns), CSV_TEXT_OPTIONS).alias("value"))
