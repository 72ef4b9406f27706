"""Compress vectors to one byte for each part, by codebooks fitted with whole numbers.

Vectors are scaled to integers and cut into equal parts; each part position
has a codebook whose entries are refined over all vectors (Lloyd's method).
Later rounds are cheap because most entries soon stop moving: a part whose own
entry stayed where it was keeps its stored distance and is compared only with
the entries that moved.  Parts whose entry moved are compared with all.  All
arithmetic is exact, so both ways find the same entry, the lowest of equally
near ones, and results don't depend on how rows are partitioned.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from demandkit.llm.workers import map_arrow
from demandkit.session import remove_own_folder, work_path

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024


@dataclass(frozen=True)
class Codebooks:
    """The entries of each part position: arrays of whole numbers, a row an entry."""

    books: list[np.ndarray]

    def moved(self, older: "Codebooks") -> list[np.ndarray]:
        """Which entries of each part position differ from those of an older version."""
        return [(new != old).any(1) for new, old in zip(self.books, older.books)]

    @property
    def cuts(self) -> np.ndarray:
        """First component of each part, and the number of components."""
        return np.cumsum([0, *(book.shape[1] for book in self.books)])


def distances(values: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Exact squared distances of rows of whole numbers to every entry."""
    top = int(max(np.abs(values).max(initial=0), np.abs(book).max(initial=0)))
    if 4 * top * top * max(1, values.shape[1]) < 1 << 53:  # floats of this size hold every whole number
        v, b = values.astype(np.float64), book.astype(np.float64)
        return ((v * v).sum(1)[:, None] - 2 * (v @ b.T) + (b * b).sum(1)).astype(np.int64)
    return np.stack([((values - entry) ** 2).sum(1) for entry in book], 1)


def nearest(values: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry of each row, the lowest of equally near ones, and its squared distance."""
    found = distances(values, book)
    code = found.argmin(1)
    return code, found[np.arange(len(code)), code]


def renew(values: np.ndarray, book: np.ndarray, moved: np.ndarray, code: np.ndarray, error: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What ``nearest`` finds after the ``moved`` entries changed, given what it found before."""
    code, error = code.copy(), error.copy()
    if not len(code) or not moved.any():
        return code, error
    again = moved[code]
    active, settled = np.flatnonzero(moved), np.flatnonzero(~again)
    if len(settled):
        near, far = nearest(values[settled], book[active])
        near = active[near]
        closer = (far < error[settled]) | ((far == error[settled]) & (near < code[settled]))
        code[settled[closer]], error[settled[closer]] = near[closer], far[closer]
    if again.any():
        code[again], error[again] = nearest(values[again], book)
    return code, error


class _Sums:
    """Sums and numbers of the parts assigned to each entry, added up over a task."""

    def __init__(self, books: Codebooks):
        self.total = [np.zeros(book.shape, np.int64) for book in books.books]
        self.count = [np.zeros(len(book), np.int64) for book in books.books]

    def add(self, part: int, values: np.ndarray, code: np.ndarray) -> None:
        order = np.argsort(code, kind="stable")
        found, first = np.unique(code[order], return_index=True)
        self.total[part][found] += np.add.reduceat(values[order], first, axis=0)
        self.count[part] += np.bincount(code, minlength=len(self.count[part]))

    def rows(self, schema: pa.Schema) -> pa.RecordBatch:
        rows = [{"part": p, "entry": int(e), "number": int(self.count[p][e]), "total": self.total[p][e].tolist()}
                for p in range(len(self.count)) for e in np.flatnonzero(self.count[p])]
        return pa.RecordBatch.from_pylist([{"sums": row} for row in rows], schema)


_SUMS = "sums struct<part: int, entry: int, number: long, total: array<long>>"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _lists(rows: np.ndarray) -> pa.Array:
    at = np.arange(0, rows.size + 1, max(1, rows.shape[1]), dtype=np.int32)
    return pa.ListArray.from_arrays(at, rows.ravel())


def _assign(state: DataFrame, books: Codebooks, moved: list[np.ndarray] | None, sums: bool) -> DataFrame:
    """``state`` with codes and errors under ``books``; with ``sums``, also rows of each task's sums.

    One pass over the vectors gives both, so they are read once a round.
    """
    row = StructField("row", state.schema["row"].dataType)
    columns = "values array<long>, codes array<long>, errors array<long>" + (f", {_SUMS}" if sums else "")
    schema = StructType([row, *StructType.fromDDL(columns).fields])
    cuts = books.cuts

    kinds = to_arrow_schema(schema)

    def work(batches):
        total = _Sums(books)
        for batch in batches:
            if not batch.num_rows:
                continue
            values = _matrix(batch.column("values"), cuts[-1])
            found = []
            for p, book in enumerate(books.books):
                piece = values[:, cuts[p]:cuts[p + 1]]
                if moved is None:
                    found.append(nearest(piece, book))
                else:
                    codes, errors = (_matrix(batch.column(n), len(books.books))[:, p] for n in ("codes", "errors"))
                    found.append(renew(piece, book, moved[p], codes, errors))
                if sums:
                    total.add(p, piece, found[-1][0])
            columns = [batch.column("row"), batch.column("values"), *(_lists(np.stack(x, 1)) for x in zip(*found))]
            if sums:
                columns.append(pa.nulls(batch.num_rows, kinds.field("sums").type))
            yield pa.RecordBatch.from_arrays(columns, names=kinds.names)
        if sums:
            last = total.rows(pa.schema([kinds.field("sums")]))
            yield pa.RecordBatch.from_arrays([*(pa.nulls(last.num_rows, k.type) for k in list(kinds)[:-1]), last.column(0)],
                                             names=kinds.names)

    return map_arrow(state, work, schema)


def _refined(books: Codebooks, assigned: DataFrame) -> Codebooks:
    """Every entry replaced by the floor of the mean of its parts; unused entries stay.

    What reaches the driver is one number for each component of each entry.
    """
    sums = assigned.where("sums is not null").select("sums.*").select("part", "entry", "number", F.posexplode("total"))
    rows = sums.groupBy("part", "entry", "pos").agg(F.sum("number").alias("number"), F.sum(F.col("col").cast("decimal(38,0)")).alias("total"))
    new = [book.copy() for book in books.books]
    for row in rows.collect():
        new[row.part][row.entry, row.pos] = int(row.total) // row.number
    return Codebooks(new)


def compress(vectors: DataFrame, column: str = "embedding", key: str = "vec_id", parts: int = PARTS,
             entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks]:
    """Codes of all usable vectors, and the codebooks that they refer to.

    The result has the columns of ``vectors`` without ``column``, and ``code``
    (a byte for each part) and ``error`` (squared distance to the entries, in
    units of 1/1024 squared); columns that already bear these names are
    replaced.  Codebooks start from the vectors with the smallest keys.

    Left out are vectors that are null, hold null or non-finite components, or
    differ in length from the one with the smallest key.  Components too large
    for exact 64-bit distances count as the largest that fits.  Repeated rows
    stay repeated; an empty table gives empty codebooks.
    """
    if not 0 < entries <= 256:
        raise ValueError("codes are single bytes: from 1 to 256 entries")
    spark = vectors.sparkSession
    usable = vectors.where(F.col(column).isNotNull() & ~F.exists(
        column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    first = lambda rows: [r[0] for r in rows.orderBy(F.col(key).asc_nulls_last(), column).limit(entries).select(column).collect()]
    start = first(usable)
    width = len(start[0]) if start else 0
    usable = usable.where(F.size(column) == width)
    if any(len(x) != width for x in start):
        start = first(usable)
    limit = isqrt((1 << 62) // max(1, width)) // 2
    book = np.clip(np.floor(np.array(start, np.float64).reshape(len(start), width) * SCALE), -limit, limit).astype(np.int64)
    books = Codebooks(np.array_split(book, parts, axis=1))

    kept = [F.col(f"`{n}`") for n in vectors.columns if n not in (column, "code", "error")]
    scaled = F.transform(column, lambda x: F.floor(F.greatest(F.lit(-float(limit)), F.least(F.lit(float(limit)), x.cast("double") * SCALE))))
    state = usable.select(F.struct(*kept).alias("row"), scaled.cast("array<bigint>").alias("values"))
    moved, done = None, None
    for _ in range(rounds if start else 0):
        path = work_path(spark, "vector-codes")
        _assign(state, books, moved, sums=True).write.parquet(path)
        if done:
            remove_own_folder(spark, done)  # written by the round before, replaced by this one
        assigned, done = spark.read.parquet(path), path
        state = assigned.where("sums is null").drop("sums")
        newer = _refined(books, assigned)
        moved, books = newer.moved(books), newer
    coded = _assign(state, books, moved, sums=False)
    digits = F.array_join(F.transform("codes", lambda x: F.lpad(F.hex(x), 2, "0")), "")
    return coded.select("row.*", F.to_binary(digits, F.lit("hex")).alias("code"),
                        F.aggregate("errors", F.lit(0).cast("long"), lambda a, x: a + x).alias("error")), books
