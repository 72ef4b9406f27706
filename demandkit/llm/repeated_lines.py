"""Drop lines that many documents share: licence notices, navigation, footers.

Lines are normalised, hashed and exploded with their positions; a hash found
in enough distinct documents marks a common line, which stays only in the
document with the largest id.  Each document is then put together again from
the lines whose positions remain.  Only hashes and positions are shuffled by
line; texts are shuffled at most once, by document.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.session import materialize

BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def mark_common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Each document with its lines and the positions of those to drop.

    ``docs`` needs ``doc_id`` and ``text``.  The result has a row per input
    row: ``doc`` (all its columns), ``lines`` (the text split at line feeds)
    and ``dropped`` (positions from zero; null if none).  A line is common if
    its key has at least ``min_chars`` characters and stands in at least
    ``min_docs`` documents with different ids; all lines with that key go,
    except in the document with the largest id among them.

    A null text is one empty line.  Rows without an id add no document to a
    line's count and keep none of the common lines.  Rows that repeat an id
    count as one document.
    """
    rows = docs.select(
        F.struct(*(docs[c] for c in docs.columns)).alias("doc"),
        F.col("doc_id").alias("id"),
        F.xxhash64(F.col("text")).alias("same"),
        F.split(F.coalesce(F.col("text"), F.lit("")), "\n").alias("lines"),
    )
    # Two hashes with different seeds: together wide enough that lines of a huge corpus don't collide.
    keys = F.transform("lines", lambda line, at: F.struct(at.alias("at"), line_key(line).alias("key")))
    long_keys = F.filter(keys, lambda x: F.char_length(x["key"]) >= min_chars)
    hashed = F.transform(long_keys, lambda x: F.struct(
        x["at"].alias("at"), F.xxhash64(x["key"]).alias("h"), F.xxhash64(F.lit(1), x["key"]).alias("g")))
    found = rows.select("id", "same", F.explode(hashed).alias("x")).select("id", "same", "x.*")
    common = materialize(
        found.groupBy("h", "g").agg(F.count_distinct("id").alias("holders"), F.max("id").alias("last"))
        .where(F.col("holders") >= min_docs).select("h", "g", "last"), "common-lines")
    gone = (found.join(common, ["h", "g"]).where(~F.col("id").eqNullSafe(F.col("last")))
            .groupBy(F.col("id").alias("of"), F.col("same").alias("alike")).agg(F.collect_set("at").alias("dropped")))
    return (rows.join(gone, F.col("id").eqNullSafe(F.col("of")) & (F.col("same") == F.col("alike")), "left")
            .select("doc", "lines", "dropped"))


def kept_text(lines: str = "lines", dropped: str = "dropped") -> Column:
    """The lines whose positions aren't dropped, joined by line feeds."""
    rest = F.filter(lines, lambda _, at: ~F.array_contains(dropped, at))
    return F.array_join(F.when(F.col(dropped).isNull(), F.col(lines)).otherwise(rest), "\n")


def drop_common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with the common lines taken out of ``text``; a null text stays null."""
    marked = mark_common_lines(docs, min_chars, min_docs)
    text = F.when(F.col("doc.text").isNotNull(), kept_text())
    return marked.select(*((text if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns))
