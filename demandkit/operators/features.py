"""Feature encoding: dictionary codes, label indexing, one-hot vectors, assembly and widening.

Codes are computed from aggregated distinct values (a partial aggregate, so
a hot value never sits whole in one task) and attached by a join against the
small code table, which is broadcast only after its size is checked.  Values
are numbered range by range, so no task holds a whole column's values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.operators.stats import running_totals
from demandkit.session import bounded_broadcast


def dictionary(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``(field, value, code)``: distinct non-null values of each field coded from 0 in ascending text order.

    One scan emits a ``(field, value)`` row per field; the distinct values are
    a partial aggregate, so only the (small) vocabularies are shuffled.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields
    ]))
    distinct = (df.select(pairs.alias("p")).select("p.field", "p.value")
                .where(F.col("value").isNotNull()).distinct())
    numbered = running_totals(distinct.withColumn("_one", F.lit(1)), ["value"], {"code": "_one"}, within="field")
    return numbered.select("field", "value", F.col("code").cast("int").alias("code"))


def encode_with(df: DataFrame, codes: DataFrame, field: str, out: str) -> DataFrame:
    """Attach the code of ``field`` (left join; unknown values get null)."""
    table = bounded_broadcast(
        codes.where(F.col("field") == field).select(F.col("value").alias(field), F.col("code").alias(out))
    )
    return df.join(table, field, "left")


def frequency_index(df: DataFrame, column: str) -> DataFrame:
    """``(value, n, index)``: distinct non-null values by count descending, ties by value ascending."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    numbered = running_totals(counts.withColumn("_one", F.lit(1)), [F.desc("n"), F.asc(column)], {"index": "_one"})
    return numbered.select(column, "n", F.col("index").cast("double").alias("index"))


def one_hot_array(index: Column | str, size: Column | int) -> Column:
    """Indicator array of length ``size`` with 1.0 at ``index`` (every category kept); all 0.0 where there is no such index.

    The array is joined from runs of zeros: an expression evaluated for each
    cell costs many times more when a column has thousands of categories.
    """
    at = (F.col(index) if isinstance(index, str) else index).cast("int")
    last = (F.lit(size) if isinstance(size, int) else size) - 1
    zeros = lambda n: F.array_repeat(F.lit(0.0), n)
    hot = F.concat(zeros(at), F.array(F.lit(1.0)), zeros(last - at))
    cells = F.size(F.sequence(F.lit(0), last))  # ``size``, but 2 for a column without any category
    return F.coalesce(F.when(at.between(0, last), hot), zeros(cells))


def one_hot_encode(df: DataFrame, column: str, keep: Sequence[str]) -> DataFrame:
    """``<column>_index`` by frequency (ties by value) and ``<column>_vector`` keeping every category."""
    index = frequency_index(df, column)
    k = index.count()
    coded = df.join(bounded_broadcast(index.select(column, F.col("index").alias(f"{column}_index"))), column, "left")
    return coded.select(*keep, f"{column}_index", one_hot_array(f"{column}_index", k).alias(f"{column}_vector"))


ENUM_KEY = "isEnum"
LABEL_KEY = "isLabel"


def mark(df: DataFrame, enum_cols: Sequence[str], label_cols: Sequence[str] = ()) -> DataFrame:
    """Set ``isEnum`` / ``isLabel`` column metadata, keeping any metadata already present."""
    cols = []
    for field in df.schema.fields:
        meta = dict(field.metadata)
        if field.name in enum_cols:
            meta[ENUM_KEY] = True
        if field.name in label_cols:
            meta[LABEL_KEY] = True
        cols.append(F.col(field.name).alias(field.name, metadata=meta))
    return df.select(*cols)


def encode_by_metadata(df: DataFrame) -> DataFrame:
    """Replace every column marked ``isEnum`` and not ``isLabel`` by ``<c>_index`` and ``<c>_vector``.

    Indexes run from 0, most frequent value first, ties by value ascending;
    vectors are indicator arrays over all codes.  Rows with a null in a
    marked column are dropped.  Marked columns must be strings or numbers.
    """
    marked = [f for f in df.schema.fields
              if f.metadata.get(ENUM_KEY) and not f.metadata.get(LABEL_KEY)]
    for f in marked:
        if f.dataType.typeName() not in {"string", "integer", "long", "short", "byte", "double", "float"}:
            raise TypeError(f"column {f.name!r} of type {f.dataType.simpleString()} cannot be encoded")
    names = [f.name for f in marked]
    rows = out = df.dropna(subset=names) if names else df
    for name in names:
        index = frequency_index(rows, name)
        k = index.count()
        out = out.join(bounded_broadcast(index.select(name, F.col("index").alias(f"{name}_index"))), name, "left")
        out = out.withColumn(f"{name}_vector", one_hot_array(f"{name}_index", k))
    ordered = []
    for field in df.schema.fields:
        if field.name in names:
            ordered += [f"{field.name}_index", f"{field.name}_vector"]
        else:
            ordered.append(field.name)
    return out.select(*ordered)


def assemble(df: DataFrame, inputs: Sequence[str], out: str = "features", as_vector: bool = False) -> DataFrame:
    """Pack numeric columns into one array (or ML vector) column; rows with a null input are dropped."""
    packed = F.array(*[F.col(c).cast("double") for c in inputs])
    if as_vector:
        packed = array_to_vector(packed)
    return df.dropna(subset=list(inputs)).withColumn(out, packed)
