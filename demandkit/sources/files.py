"""Readers and writers for the plain-text formats the experiments exchange.

* delimited text without header or quoting (tab-separated by default),
* comma-separated numeric tables (``f0..fN, label``),
* whitespace-separated numeric vectors, one per line, with blank and header
  lines dropped,
* LIBSVM ``label index:value ...`` files (indices start at 1 in the file),
* text lines (one delimited line per row).

All readers take declared schemas (no inference) and return DataFrames; the
parsing is Spark's CSV/text/LIBSVM readers plus column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandkit.operators.relational import to_csv_lines


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = "\t",
                   mode: str = "PERMISSIVE") -> DataFrame:
    """Headerless delimited text under ``path`` (a file, folder or glob), fields split on ``sep`` with no quoting.

    ``mode="FAILFAST"`` rejects lines whose field count or types do not fit the schema.
    """
    return (spark.read.schema(schema).option("sep", sep).option("quote", "\u0000").option("header", False)
            .option("mode", mode).csv(path))


def numeric_schema(n_features: int, label: str = "label") -> T.StructType:
    """``f0..f{n-1}`` and a label, all doubles."""
    return T.StructType([T.StructField(f"f{i}", T.DoubleType()) for i in range(n_features)]
                        + [T.StructField(label, T.DoubleType())])


def read_numeric_csv(spark: SparkSession, path: str, n_features: int) -> DataFrame:
    """Comma-separated doubles read as ``f0..f{n-1}, label``."""
    return read_delimited(spark, path, numeric_schema(n_features), sep=",")


def read_vectors(spark: SparkSession, path: str, header_marker: str | None = None) -> DataFrame:
    """One dense vector per non-blank line of whitespace-separated numbers.

    Lines containing ``header_marker`` (a header word) are dropped, as are
    blank lines; cells are trimmed and empty cells ignored.
    """
    lines = spark.read.text(path)
    keep = F.col("value").rlike(r"\S")
    if header_marker:
        keep = keep & ~F.col("value").contains(header_marker)
    cells = F.filter(F.split(F.trim(F.col("value")), r"[\t ]+"), lambda c: c != "")
    return lines.where(keep).select(array_to_vector(F.transform(cells, lambda c: c.cast("double"))).alias("features"))


# A plain decimal number, perhaps with an exponent and with spaces around it.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def read_numbers(spark: SparkSession, path: str, n_columns: int, sep: str = "\t") -> tuple[DataFrame, DataFrame]:
    """Numeric text files without header: the good lines as columns ``c1..cN``, and the others as ``file`` and ``line``.

    A good line holds exactly ``n_columns`` numbers.
    """
    fields = F.split("value", F.lit(f"\\Q{sep}\\E"))
    good = (F.size(fields) == n_columns) & F.forall(fields, lambda x: x.rlike(NUMBER))
    lines = spark.read.text(path)
    numbers = [F.trim(F.get(fields, F.lit(i))).try_cast("double").alias(f"c{i + 1}") for i in range(n_columns)]
    return (lines.where(good).select(*numbers),
            lines.where(~good).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")))


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Lines of numbers as ``point``, an array of doubles.

    Numbers are separated by tabs or spaces.  Empty fields are ignored, and so
    are lines without any field and lines with a field that isn't a number,
    such as a header.
    """
    fields = F.filter(F.split("value", r"\s+"), lambda x: x != "")
    return (spark.read.text(path).where((F.size(fields) > 0) & F.forall(fields, lambda x: x.rlike(NUMBER)))
            .select(F.transform(fields, lambda x: x.try_cast("double")).alias("point")))


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """LIBSVM file as ``label double, features vector`` (sparse, indices from 0)."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)


def write_libsvm(df: DataFrame, path: str) -> None:
    """Write ``label, features`` rows as LIBSVM text, replacing earlier output."""
    df.select("label", "features").write.mode("overwrite").format("libsvm").save(path)


def write_lines(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> None:
    """Write rows as comma-separated text lines, replacing earlier output."""
    cols = list(columns or df.columns)
    to_csv_lines(df.select(*cols)).write.mode("overwrite").text(path)
