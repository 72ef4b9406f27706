"""Document fingerprints by winnowing, as column expressions only.

A text is read as a row of units (words, or single characters in scripts that
don't separate words).  Every run of ``GRAM`` units is hashed, and of every
``WINDOW`` neighbouring hashes the smallest is kept with its position, the
rightmost among equals.  Two texts that share ``GRAM + WINDOW - 1`` units in a
row therefore share a kept hash, and the positions tell where.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 4
WINDOW = 5
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}"
# Longest unit: a long run without spaces, such as encoded data, is cut into several.
UNITS = rf"[{UNSPACED}]|[^\s{UNSPACED}]{{1,24}}"
BUCKET_ROWS = 512
MOST_BUCKETS = 10_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def fingerprint(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """Kept hashes of a text with their positions: an array of ``at`` (first unit, from zero) and ``hash``.

    A text with fewer than ``gram`` units has one hash, that of all of them; a
    null or blank text has none.
    """
    units = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(UNITS), F.lit(0))

    def grams(u: Column) -> Column:
        runs = F.transform(F.slice(u, 1, F.greatest(F.size(u) - (gram - 1), F.lit(0))),
                           lambda x, i: F.xxhash64(x, *(F.get(u, i + k) for k in range(1, gram))))
        return (F.when(F.size(u) >= gram, runs).when(F.size(u) > 0, F.array(F.xxhash64(u)))
                .otherwise(F.array().cast("array<bigint>")))

    def kept(h: Column) -> Column:
        marked = F.transform(h, lambda x, i: F.when(_kept(h, x, i, window), F.struct(i.alias("at"), x.alias("hash"))))
        return F.filter(marked, F.isnotnull)

    return let(let(F.transform(units, lambda x: F.xxhash64(x)), grams), kept)


def _kept(h: Column, x: Column, i: Column, window: int) -> Column:
    """Whether some window has its minimum here: enough neighbours on both sides that are larger, or equal and to the left."""
    def reach(step: int, beats: Callable[[Column, Column], Column]) -> Column:
        found = F.lit(window - 1)
        for k in range(window - 1, 0, -1):
            other = F.get(h, i + step * k)
            found = F.when(beats(other, x), found).otherwise(k - 1)
        return found

    left, right = reach(-1, lambda a, b: a >= b), reach(1, lambda a, b: a > b)
    return left + right + 1 >= F.least(F.lit(window), F.size(h))


def likeness(a: Column, b: Column) -> Column:
    """Shared part of two sets of kept hashes, from 0 to 1 (1 if both are empty)."""
    both = F.size(F.array_union(a, b))
    return F.when(both == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / both)


def with_next(docs: DataFrame, columns: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """``doc_id``, ``text``, each of ``columns`` (made from the text), and all but the id of the next document.

    The next document is the one with the next larger ``doc_id``; after the
    last comes the first.  Rows that repeat an id follow each other, ordered by
    their text; rows without an id come before the others.  Names of the next
    document's columns start with ``next_``.

    Documents are dealt into ranges of ids, each ordered on its own.  The first
    of each range also joins the range before it, where it only serves as the
    next of the last; so no task orders the whole table.
    """
    count = docs.count()
    buckets = max(1, min(MOST_BUCKETS, count // BUCKET_ROWS))
    shares = [k / buckets for k in range(1, buckets)]
    bounds = sorted(set(docs.agg(F.percentile_approx("doc_id", shares)).first()[0] or [])) if shares else []
    limits = F.array(*map(F.lit, bounds)).cast("array<bigint>") if bounds else F.array().cast("array<bigint>")
    rows = docs.select("doc_id", "text", F.size(F.filter(limits, lambda b: b <= F.col("doc_id"))).alias("bucket"))
    firsts = sorted((r["first"], r["bucket"]) for r in rows.where("doc_id is not null").groupBy("bucket")
                    .agg(F.min("doc_id").alias("first")).collect())  # at most MOST_BUCKETS rows
    used = [b for _, b in firsts] or [0]
    guests = docs.sparkSession.createDataFrame(
        [(first, used[k - 1]) for k, (first, _) in enumerate(firsts)], "first long, visits int")
    placed = (rows.join(F.broadcast(guests), rows["doc_id"] == guests["first"], "left")
              .select("doc_id", "text", F.explode(F.filter(F.array(
                  F.struct(F.lit(0).alias("guest"), F.col("bucket")),
                  F.when(F.col("visits").isNotNull(), F.struct(F.lit(1).alias("guest"), F.col("visits").alias("bucket")))),
                  F.isnotnull)).alias("place")))
    order = Window.partitionBy("place.bucket").orderBy("place.guest", "doc_id", F.xxhash64("text"))
    made = placed.repartition("place.bucket").select("doc_id", "text", "place", *(f(F.col("text")).alias(c) for c, f in columns.items()))
    following = [F.lead(c).over(order).alias(f"next_{c}") for c in ("text", *columns)]
    return made.select("doc_id", "text", *columns, "place.guest", *following).where("guest = 0").drop("guest")
