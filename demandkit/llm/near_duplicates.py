"""Near-duplicate documents by an LSH forest of MinHash signatures.

Each document's word shingles give a signature of minimal hashes, cut into
several keys.  Sorting the documents by one key puts those with the longest
common prefix side by side: a tree of the forest.  Neighbours become
candidates.  How long a prefix they must share depends on the region: few
documents with the same short prefix are all compared, crowded ones only with
those that share a longer one.  Candidates are confirmed on their full sets of
shingles, and linked documents form components.

Neighbours alone don't join a crowd, such as thousands of edited copies that are
only like their original.  So each crowd elects a centre, which is compared with
every member; then all members with the same whole key that are still in
different components are compared, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.llm import words
from demandkit.llm.components import connected_components
from demandkit.llm.sorted_arrays import pack, unpack
from demandkit.llm.workers import map_arrow
from demandkit.session import bounded_broadcast, materialize

TREES = 24
DEPTH = 6
LEAST_DEPTH = 3
REGION = 8
REACH = 4
LEAST_TREES = 2
ROWS_PER_RANGE = 50_000
BLOCK = 100_000  # shingles on each side of a comparison of many documents with many
MAP_BITS = 1 << 26  # 8 MB on every executor, whatever the number of documents

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 2**64, TREES * DEPTH, np.uint64) | np.uint64(1)
_SHIFTS = _random.integers(0, 2**64, TREES * DEPTH, np.uint64)


def shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of each text in ascending order, and the first of each text (one more than rows).

    A-Z count as lower case.  A text with fewer than ``width`` words has its
    whole sequence of words as one shingle, a text without words has none.
    """
    data, offsets = words.flat(column)
    data = words.LOWER[data]
    starts, ends, first = words.find_words(data, offsets)
    hashes = words.hash_words(data, starts, ends)
    at = words.runs_within(first, width)
    doc, found = words.owners(first)[at], words.roll(hashes, width)[at]
    count = np.diff(first)
    for size in range(1, width):
        short = np.flatnonzero(count == size)
        if len(short):
            doc = np.concatenate([doc, short])
            found = np.concatenate([found, words.mix(words.roll(hashes, size)[first[short]] + np.uint64(size))])
    order = np.lexsort((found, doc))
    doc, found = doc[order], found[order]
    new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (found[1:] != found[:-1])])[:len(doc)]
    doc, found = doc[new], found[new]
    return found, np.searchsorted(doc, np.arange(len(column) + 1))


def _per_text(ufunc: np.ufunc, values: np.ndarray, first: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return ufunc.reduceat(values, first[:-1][rows]) if len(rows) else values[:0]


def sign(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, two hashes of the whole set (``x``, ``y``) and the ``signature`` of every document."""
    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        found, first = shingles(part.column("text"), width)
        size = np.diff(first)
        rows = np.flatnonzero(size)  # others have no set, so no signature
        x, y = np.zeros(len(size), np.uint64), np.zeros(len(size), np.uint64)
        x[rows] = _per_text(np.add, words.mix(found), first, rows)
        y[rows] = _per_text(np.add, words.mix(found ^ _SHIFTS[0]), first, rows)
        marks = np.zeros((len(rows), TREES * DEPTH), ">u2")
        for k in range(TREES * DEPTH):
            spread = (found ^ _SHIFTS[k]) * _FACTORS[k]
            marks[:, k] = _per_text(np.minimum, spread, first, rows) & np.uint64(0xFFFF)  # a minimum's high bits are mostly 0
        signature = np.full(len(size), None, object)
        signature[rows] = [m.tobytes() for m in marks]
        return pa.record_batch([part.column("doc_id"), pa.array(size), pa.array(x.view(np.int64)), pa.array(y.view(np.int64)),
                                pa.array(signature, pa.binary())], names=["doc_id", "n_shingles", "x", "y", "signature"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_arrow(docs.select("doc_id", "text"), words.map_text(work),
                     f"doc_id {kind}, n_shingles long, x long, y long, signature binary")


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document and tree, with the tree's part of the signature."""
    for batch in batches:
        marks = np.frombuffer(b"".join(batch.column("signature").to_pylist()), f"S{2 * DEPTH}")
        raw = pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * DEPTH), len(marks), [None, pa.py_buffer(marks.tobytes())])
        yield pa.record_batch([pa.array(np.tile(np.arange(TREES, dtype=np.int32), batch.num_rows)), raw.cast(pa.binary()),
                               *(pa.array(np.repeat(batch.column(c).to_numpy(), TREES)) for c in ("doc", "size"))],
                              names=["tree", "key", "doc", "size"])


def neighbours(tree: np.ndarray, keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Candidate pairs, and whether each is from a crowded region, among rows sorted by tree and key (``keys``: a row of ``DEPTH`` numbers each).

    Rows at most ``REACH`` places apart are candidates if they share the least
    prefix.  All rows of a region are, too; a region is the largest group with a
    common prefix that has at most ``REGION`` rows.
    """
    n = len(docs)
    if n < 2:
        return docs[:0], docs[:0], np.zeros(0, bool)
    same = np.column_stack([tree[1:] == tree[:-1], keys[1:] == keys[:-1]])
    common = np.cumprod(same, axis=1).sum(1) - 1
    crowd = np.concatenate([[0], np.cumsum(common < LEAST_DEPTH)])
    left, right = [], []
    for reach in range(1, min(REACH, n - 1) + 1):
        at = np.flatnonzero(crowd[:-reach] == crowd[reach:])
        left.append(at)
        right.append(at + reach)
    done = np.zeros(n, bool)
    for depth in range(LEAST_DEPTH, DEPTH + 1):
        region = np.concatenate([[0], np.cumsum(common < depth)])
        small = (np.bincount(region)[region] <= REGION) & ~done
        for reach in range(REACH + 1, min(REGION, n)):
            at = np.flatnonzero(small[:-reach] & (region[:-reach] == region[reach:]))
            left.append(at)
            right.append(at + reach)
        done |= small
    left, right = np.concatenate(left), np.concatenate(right)
    a, b = docs[left], docs[right]
    return np.minimum(a, b), np.maximum(a, b), (np.bincount(crowd)[crowd] > REGION)[left]


def crowds(tree: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows in crowded regions, and for each a number of its least prefix and one of its whole key.

    The first and last region count as crowded, as they may go on beyond these rows.
    """
    marks = keys.astype(np.uint64)
    near, rest = tree.astype(np.uint64), np.zeros(len(tree), np.uint64)
    for k in range(DEPTH):
        if k < LEAST_DEPTH:
            near = near << np.uint64(16) | marks[:, k]
        else:
            rest = rest << np.uint64(16) | marks[:, k]
    region = np.cumsum(near != np.roll(near, 1))
    rows = np.flatnonzero((np.bincount(region)[region] > REGION) | (region == region[:1]) | (region == region[-1:]))
    return rows, near[rows].view(np.int64), words.mix(words.mix(near[rows]) ^ rest[rows]).view(np.int64)


def _candidates(percent: int):
    """Candidates among sorted rows, without those whose sets differ too much in size to be alike enough.

    Members of crowds follow as rows without ``b``.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches), names)
        tree, doc, size = (rows.column(c).to_numpy() for c in ("tree", "doc", "size"))
        keys = np.frombuffer(b"".join(rows.column("key").to_pylist()), ">u2").reshape(-1, DEPTH)
        a, b, crowded = neighbours(tree, keys, np.arange(len(doc)))
        fit = 100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b])
        a, b, crowded = doc[a[fit]], doc[b[fit]], crowded[fit]
        pairs = pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b), "crowded": crowded})
        at, near, same = crowds(tree, keys)
        members = pa.table({"a": doc[at], "size": size[at], "near": near, "same": same})
        yield from pa.concat_tables([pairs, members], promote_options="default").to_batches()

    names = pa.schema([("tree", pa.int32()), ("key", pa.binary()), ("doc", pa.int64()), ("size", pa.int64())])
    return work


def _promising(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs whose signatures agree about as often as ``percent`` asks, with five standard errors to spare.

    One byte of each minimal hash is enough to compare, and much smaller than the sets.
    """
    share = percent / 100
    least = share - 5 * (share * (1 - share) / (TREES * DEPTH)) ** 0.5

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            short = [x[1::2] for x in batch.column("signature").to_pylist()]
            yield pa.record_batch([batch.column("doc"), pa.array(short, pa.binary())], names=["doc", "short"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, TREES * DEPTH) for c in ("x", "y"))
            yield batch.select(["a", "b", "trees"]).filter(pa.array((x == y).mean(1) >= least))

    short = map_arrow(classes.select("doc", "signature"), shorten, "doc long, short binary")
    both = (pairs.join(short.select(F.col("doc").alias("a"), F.col("short").alias("x")), "a")
            .join(short.select(F.col("doc").alias("b"), F.col("short").alias("y")), "b"))
    return map_arrow(both.select("a", "b", "trees", "x", "y"), compare, "a long, b long, trees long")


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are alike enough."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = unpack(x.as_buffer()), unpack(y.as_buffer())
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # Pairs are small next to sets: while their number allows it, they go to the sets rather than the sets to them.
    known = bounded_broadcast(pairs)
    first = sets.select(F.col("doc").alias("a"), F.col("hashes").alias("set_a")).join(known, "a")
    second = sets.select(F.col("doc").alias("b"), F.col("hashes").alias("set_b")).join(known, "b", "left_semi")
    return map_arrow(first.join(second, "b").select("a", "b", "set_a", "set_b"), work, "a long, b long")


def link_parts(table: pa.Table, percent: int) -> pa.Table:
    """Links that join the parts of a block of documents wherever two of different parts are alike enough.

    Documents of ``side`` 0 are compared with those of side 1, or with each other if there are no others.
    """
    table = table.filter(pc.greater(pc.binary_length(table.column("hashes")), 0))
    side, doc, part = (table.column(c).to_numpy().copy() for c in ("side", "doc", "part"))
    sets = [unpack(x.as_buffer()) for x in table.column("hashes")]
    size = np.array([len(x) for x in sets], np.int64)
    first = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
    codes = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_inverse=True)[1]
    here = np.zeros(len(codes), np.int32)
    two = side.any()
    links = []
    for i in np.flatnonzero(side == (side.mean() < 0.5)) if two else range(len(doc)):
        other = part != part[i]
        if two:
            other &= side != side[i]
        if not other.any():
            continue
        own = codes[first[i]:first[i + 1]]
        here[own] = 1
        both = np.add.reduceat(here[codes], first[:-1])
        here[own] = 0
        alike = np.flatnonzero(other & (100 * both >= percent * (size + size[i] - both)))
        parts, at = np.unique(part[alike], return_index=True)
        links += [(doc[i], b) for b in doc[alike[at]]]
        part[np.isin(part, parts)] = part[i]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _link_blocks(blocks: DataFrame, parts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the documents of each block (``block``, ``side``, ``doc``) that are in different components."""
    placed = (blocks.join(parts, F.col("doc") == F.col("node"), "left")
              .select("block", "side", "doc", F.coalesce("component", "doc").alias("part")))
    placed = bounded_broadcast(materialize(placed, "blocks"))
    return (sets.join(placed, "doc").select("block", "side", "doc", "part", "hashes")
            .groupBy("block").applyInArrow(lambda table: link_parts(table, percent), "a long, b long"))


def _salt(parts: str) -> Column:
    return F.pmod(F.xxhash64("doc"), F.col(parts))


def _around_centres(members: DataFrame) -> DataFrame:
    """Blocks that compare every member of a crowd with its centre.

    The centre is the member whose own crowds are the largest in sum: the
    original of edited copies follows the common signature in every tree.
    """
    fame = members.groupBy("doc").agg(F.sum("count").alias("fame"))
    centres = materialize(members.select("near", "doc").join(fame, "doc").groupBy("near")
                          .agg(F.max(F.struct("fame", "doc")).alias("most")).select("near", F.col("most.doc").alias("centre")), "centres")
    around = materialize(members.join(bounded_broadcast(centres), "near").where("doc <> centre")
                         .select("centre", "doc", "size").distinct(), "around")
    cuts = around.groupBy("centre").agg((F.floor(F.sum("size") / BLOCK) + 1).alias("parts"))
    return (around.join(bounded_broadcast(cuts), "centre")
            .select(F.xxhash64("centre", _salt("parts")).alias("block"), F.lit(1).alias("side"), "doc")
            .unionByName(cuts.select("centre", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("salt"))
                         .select(F.xxhash64("centre", "salt").alias("block"), F.lit(0).alias("side"), F.col("centre").alias("doc"))))


def _across_parts(members: DataFrame, parts: DataFrame) -> DataFrame:
    """Blocks that compare all members with the same whole key that are in different components.

    Large components have blocks of their own, which never meet each other; small ones share blocks.
    """
    placed = materialize(members.join(parts, F.col("doc") == F.col("node"), "left")
                         .select("same", "doc", "size", F.coalesce("component", "doc").alias("part")), "placed")
    shares = placed.groupBy("same", "part").agg(F.sum("size").alias("share"))
    mixed = shares.groupBy("same").agg(F.min("part").alias("least"), F.max("part").alias("most")).where("least < most").select("same")
    shares = materialize(shares.join(mixed, "same").withColumn("pool", F.when(F.col("share") > BLOCK, F.xxhash64("part")).otherwise(0)),
                         "shares")
    pools = shares.groupBy("same", "pool").agg((F.floor(F.sum("share") / BLOCK) + 1).alias("parts"))
    cuts = pools.select("same", "pool", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("salt"))
    left, right = (cuts.select("same", F.struct("pool", "salt").alias(side)) for side in ("x", "y"))
    meet = (left.join(right, "same").where("x <= y and (x.pool <> y.pool or x.pool = 0)")
            .withColumn("block", F.xxhash64("same", "x", "y")))
    sides = (meet.select("same", "block", F.lit(0).alias("side"), "x.pool", "x.salt")
             .unionByName(meet.where("x <> y").select("same", "block", F.lit(1).alias("side"), "y.pool", "y.salt")))
    return (placed.join(bounded_broadcast(shares.select("same", "part", "pool")), ["same", "part"])
            .join(bounded_broadcast(pools), ["same", "pool"]).withColumn("salt", _salt("parts"))
            .join(bounded_broadcast(sides), ["same", "pool", "salt"]).select("block", "side", "doc"))


def group_near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked if their sets of ``width``-word shingles share at
    least ``percent`` in a hundred of their union; a component's id is its
    smallest ``doc_id``, a whole number.  A null, empty or blank text has no
    shingles and is linked with nothing; a row without an id is in no component
    (null).  Rows that repeat an id count as one document, linked by any of its texts.
    """
    signed = materialize(sign(docs, width), "signatures")
    # Equal sets are one class from here on, however many documents have them.
    classes = materialize(signed.where("n_shingles > 0 and doc_id is not null").groupBy("x", "y", "n_shingles")
                          .agg(F.min(F.struct("doc_id", "signature")).alias("least"))
                          .select("x", "y", F.col("least.doc_id").cast("long").alias("doc"), "least.signature",
                                  F.col("n_shingles").alias("size")), "classes")
    trees = map_arrow(classes.select("doc", "signature", "size"), _trees, "tree int, key binary, doc long, size long")
    ranges = max(1, classes.count() * TREES // ROWS_PER_RANGE)
    ordered = trees.repartitionByRange(ranges, "tree", "key", "doc").sortWithinPartitions("tree", "key", "doc")
    # Where a region is compared in full, alike documents meet in about half of the
    # trees; a pair that meets in one alone is a chance hit. Crowded regions keep all.
    found = materialize(map_arrow(ordered, _candidates(percent), "a long, b long, crowded boolean, size long, near long, same long"),
                        "neighbours")
    pairs = materialize(_promising(found.where("a <> b")
                        .groupBy("a", "b").agg(F.count("*").alias("trees"), F.max("crowded").alias("crowded"))
                        .where((F.col("trees") >= LEAST_TREES) | F.col("crowded")).drop("crowded"), classes, percent), "candidates")
    members = found.where("b is null").select(F.col("a").alias("doc"), "size", "near", "same")
    counts = materialize(members.groupBy("near").count().where("count > 1"), "crowds")
    members = materialize(members.join(bounded_broadcast(counts), "near"), "members")

    asked = pairs.select(F.explode(F.array("a", "b")).alias("doc")).unionByName(members.select("doc"))
    sets = materialize(_sets(docs, asked, width), "shingles")
    # Each document is first compared with its likeliest partner; after that,
    # only candidates in different components still matter.
    likeliest = materialize(pairs.select(F.explode(F.array(F.struct(F.col("a").alias("of"), "trees", F.col("a"), F.col("b")),
                                                F.struct(F.col("b").alias("of"), "trees", F.col("a"), F.col("b")))).alias("x"))
                 .groupBy("x.of").agg(F.max(F.struct("x.trees", "x.a", "x.b")).alias("x")).select("x.a", "x.b").distinct(), "likeliest")
    links = materialize(_confirm(likeliest, sets, percent), "confirmed")
    parts = materialize(connected_components(links), "parts")
    where = lambda side: parts.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}"))
    rest = materialize(pairs.join(likeliest, ["a", "b"], "left_anti").join(where("a"), "a", "left").join(where("b"), "b", "left")
                       .where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b"), "rest")
    repeated = (signed.where("n_shingles > 0").join(classes.select("x", "y", "doc"), ["x", "y"])
                .where("doc_id <> doc").select(F.col("doc_id").cast("long").alias("a"), F.col("doc").alias("b")))
    links = links.unionByName(_confirm(rest, sets, percent))
    if not members.isEmpty():
        links = materialize(links.unionByName(_link_blocks(_around_centres(members), parts, sets, percent)), "linked")
        parts = connected_components(links)
        links = links.unionByName(_link_blocks(_across_parts(members, parts), parts, sets, percent))
    parts = connected_components(links.unionByName(repeated))
    return (signed.select("doc_id", "n_shingles").join(parts, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def _likely_among(rows: DataFrame, asked: DataFrame) -> DataFrame:
    """The rows whose ``doc`` is in ``asked`` and a few others, found without moving any row.

    Each asked id sets a bit of a map of fixed size that every executor receives.
    The more ids it holds, the more other rows pass; none that is asked for is lost.
    """
    spot = F.pmod(F.xxhash64("doc"), F.lit(MAP_BITS)) + 1
    bits = (asked.select(spot.alias("spot")).groupBy(F.bitmap_bucket_number("spot").alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("bits")))
    at = F.bitmap_bit_position(spot)
    byte = F.conv(F.hex(F.substring(F.col("bits"), F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.join(F.broadcast(bits), F.bitmap_bucket_number(spot) == F.col("part"))
            .where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*rows.columns))


def _sets(docs: DataFrame, asked: DataFrame, width: int) -> DataFrame:
    """Full shingle sets of the documents in ``asked`` and a few others: 40 bits of each hash, in steps that compress to half their size."""
    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        found, first = shingles(part.column("text"), width)
        found >>= np.uint64(24)
        sets = [pack(found[a:b]) for a, b in zip(first[:-1], first[1:])]
        return pa.record_batch([part.column("doc"), pa.array(sets, pa.binary())], names=["doc", "hashes"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), "text")
    return map_arrow(_likely_among(texts, asked), words.map_text(work), "doc long, hashes binary")


def drop_near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """One document of each component, with all its columns: the one with the smallest id."""
    groups = group_near_duplicates(docs, percent, width)
    gone = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")
