"""Fixity audit of web archives: find damaged records by comparing two replicas' hash trees.

Records are hashed; the hashes of each range of offsets, in their order, make
the leaves of a tree over each archive file, and every further level hashes a
few neighbouring nodes.  Equal roots mean equal files.  Where they differ, only
differing branches are followed down to the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandkit.session import materialize

FAN = 16
SPAN = 1 << 18
PAGES_PER_ARCHIVE = 1000


def warc_records(pages: DataFrame, per_archive: int = PAGES_PER_ARCHIVE) -> DataFrame:
    """Pages as WARC response records: ``archive``, ``at`` (offset in its file), ``page_id`` and ``record``.

    Every ``per_archive`` ids make up one file, in the order of their ids.  A
    null page or address is an empty one; pages without an id share a file.
    """
    url, body = F.coalesce("url", F.lit("")), F.coalesce("html", F.lit(""))
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:sha256:"),
                    F.sha2(F.concat_ws("\n", F.col("page_id").cast("string"), url), 256), F.lit(">\r\nWARC-Target-URI: "), url,
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    rows = pages.select(F.coalesce(F.floor(F.col("page_id") / per_archive).cast("long"), F.lit(-1)).alias("archive"), "page_id",
                        F.concat(head, body, F.lit("\r\n\r\n")).cast("binary").alias("record"))
    before = Window.partitionBy("archive").orderBy("page_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    at = F.coalesce(F.sum(F.octet_length("record").cast("long")).over(before), F.lit(0))
    return rows.select("archive", at.alias("at"), "page_id", "record")


def _hash_in_order(place: str) -> Column:
    """One hash of the group's hashes, ordered by ``place``; the places count, too."""
    parts = F.array_sort(F.collect_list(F.struct(F.col(place).alias("place"), F.col("hash"))))
    return F.sha2(F.array_join(F.transform(parts, lambda x: F.concat_ws(":", x["place"].cast("string"), x["hash"])), "\n"), 256)


def _digests(records: DataFrame) -> DataFrame:
    return materialize(records.select("archive", "at", F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("hash")), "digests")


def _tree(digests: DataFrame, height: int) -> list[DataFrame]:
    """The nodes of every level, from ranges of offsets up to one root per archive.

    A node gathers the records of one range or ``FAN`` nodes, so no group grows with the archive.
    """
    level = digests.groupBy("archive", F.floor(F.col("at") / SPAN).alias("node")).agg(_hash_in_order("at").alias("hash"))
    levels = [materialize(level, "hash-tree")]
    for _ in range(height):
        level = levels[-1].groupBy("archive", F.floor(F.col("node") / FAN).alias("up")).agg(_hash_in_order("node").alias("hash"))
        levels.append(materialize(level.withColumnRenamed("up", "node"), "hash-tree"))
    return levels


def _differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Keys with different hashes, or on one side only; hashes as ``left_hash`` and ``right_hash``."""
    both = (left.withColumnRenamed("hash", "left_hash").join(right.withColumnRenamed("hash", "right_hash"), keys, "full"))
    return both.where(~F.col("left_hash").eqNullSafe(F.col("right_hash")))


def audit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Records that differ between two replicas: ``archive``, ``at``, ``fault`` and both hashes.

    Each replica has a row per record with ``archive``, ``at`` (its offset) and
    ``record`` (its bytes; null counts as none).  ``fault`` is ``changed``,
    ``missing`` (only in ``left``) or ``added`` (only in ``right``).  Records that
    repeat an archive and offset are compared as one.
    """
    sides = [_digests(records) for records in (left, right)]
    last = max((side.agg(F.max("at")).first()[0] or 0) for side in sides) // SPAN
    height = 0
    while last >= FAN**height:
        height += 1
    trees = [_tree(side, height) for side in sides]
    open_nodes = _differing(trees[0][-1], trees[1][-1], ["archive", "node"]).select("archive", "node")
    for level in reversed(range(height)):
        up = open_nodes.withColumnRenamed("node", "up")
        below = [tree[level].withColumn("up", F.floor(F.col("node") / FAN)).join(up, ["archive", "up"], "left_semi").drop("up")
                 for tree in trees]
        open_nodes = materialize(_differing(*below, ["archive", "node"]).select("archive", "node"), "branches")
    found = [side.withColumn("node", F.floor(F.col("at") / SPAN)).join(open_nodes, ["archive", "node"], "left_semi")
             .groupBy("archive", "at").agg(F.array_join(F.array_sort(F.collect_list("hash")), " ").alias("hash")) for side in sides]
    fault = F.when(F.col("right_hash").isNull(), "missing").when(F.col("left_hash").isNull(), "added").otherwise("changed")
    return _differing(*found, ["archive", "at"]).select("archive", "at", fault.alias("fault"), "left_hash", "right_hash")
