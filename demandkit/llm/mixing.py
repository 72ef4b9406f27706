"""Mix documents to target weights by iterative proportional fitting, with SQL functions only.

Tokens are summed per cell: a combination of source, language and topic.  The
cells' weights are then scaled to each dimension's targets in turn until all
hold.  A cell can't give more tokens than it has, so full cells stay as they are
and the others make up for them.  What a cell should give against what it has is
the probability with which each of its documents is drawn.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandkit.session import bounded_broadcast, materialize

SWEEPS_PER_TABLE = 3
# Up to so many cells are fitted in one task, which saves a shuffle for each dimension of each sweep.
CELLS_PER_TASK = 100_000
DIMENSIONS = ("source", "lang", "topic")


def token_count(text: Column) -> Column:
    """About the number of tokens: a quarter of the bytes, which also fits scripts that write no spaces."""
    return F.ceil(F.octet_length(text) / 4).cast("long")


# Characters that end a word besides the space.
MARKS = "\t\n\r.,;:!?()[]\"'|/-"

# Words that tell what a text is about.
TOPICS = {
    "business": ["bank", "business", "company", "customer", "economy", "finance", "invoice", "market", "price", "trade"],
    "health": ["disease", "doctor", "drug", "health", "hospital", "medical", "patient", "therapy", "treatment", "virus"],
    "law": ["agreement", "contract", "copyright", "court", "judge", "law", "legal", "license", "licensed", "rights"],
    "science": ["cell", "energy", "experiment", "laboratory", "molecule", "physics", "planet", "research", "science", "theory"],
    "software": ["algorithm", "code", "compiler", "computer", "database", "file", "function", "linux", "server", "software"],
    "sport": ["coach", "cup", "football", "game", "goal", "league", "match", "player", "team", "tournament"],
}


def word_topic(text: Column, topics: Mapping[str, Sequence[str]] = TOPICS) -> Column:
    """The topic whose words are the most frequent in a text, the first of equally frequent ones; ``general`` without any."""
    known = [word for words in topics.values() for word in words]
    spaced = F.translate(F.lower(text), MARKS, " " * len(MARKS))
    hits = F.filter(F.split(spaced, " "), lambda word: word.isin(*known))

    def leading(found: Column) -> Column:
        number = lambda words: F.size(F.filter(found, lambda word: word.isin(*words)))
        counts = [F.struct(number(words).alias("n"), F.lit(-k).alias("order"), F.lit(name).alias("name"))
                  for k, (name, words) in enumerate(sorted(topics.items()))]
        return F.when(F.size(found) > 0, F.array_max(F.array(*counts))["name"]).otherwise("general")

    # An array of one, so that the words are looked up once and not for every topic.
    return F.coalesce(F.get(F.transform(F.array(hits), leading), F.lit(0)), F.lit("general"))


def temper(cells: DataFrame, dimension: str, power: float, wanted: float) -> DataFrame:
    """Targets for the values of a dimension that add up to ``wanted`` tokens: ``value``, ``target``.

    A value's target grows with its tokens to a power below 1, which lifts rare
    values, but never exceeds the tokens that it has.
    """
    values = cells.groupBy(F.col(dimension).alias("value")).agg(F.sum("tokens").cast("double").alias("has"))
    values = materialize(values.withColumn("pull", F.pow("has", F.lit(power))), "targets")
    factor = 0.0
    while True:
        full = F.col("pull") * factor >= F.col("has")
        whole, rest = values.agg(F.sum(F.when(full, F.col("has"))), F.sum(F.when(~full, F.col("pull")))).first()
        found = max(factor, (wanted - (whole or 0)) / rest) if rest else factor
        if found <= factor * (1 + 1e-9):
            return values.select("value", F.least("has", F.col("pull") * factor).alias("target"))
        factor = found


def rake(cells: DataFrame, dimensions: tuple[str, ...], tolerance: float = 1e-3, tables: int = 12, most: str | None = None) -> DataFrame:
    """``cells`` with ``weight``: its ``tokens`` scaled until every dimension meets its targets.

    ``cells`` has each dimension's target in ``target_<dimension>``.  With
    ``most``, the name of a column, no weight exceeds it.  Fitting ends when no
    value is further than ``tolerance`` (relative) from its target, or when a
    round of a few sweeps brings none nearer, or after ``tables`` rounds:
    targets that no weighting can meet are approached as far as they go.
    """
    cells = cells.withColumn("weight", F.col("tokens").cast("double"))
    limit = F.col(most).cast("double") if most else F.lit(float("inf"))
    tasks = cells.count() // CELLS_PER_TASK + 1
    gather = lambda rows, d: rows.coalesce(1) if tasks == 1 else rows.repartition(tasks, d)
    before = float("inf")
    for _ in range(tables):
        for _ in range(SWEEPS_PER_TABLE):
            for d in dimensions:
                cells = gather(cells, d)
                value, target = Window.partitionBy(d), F.col(f"target_{d}")
                full = F.col("weight") >= limit
                fixed = F.coalesce(F.sum(F.when(full, limit)).over(value), F.lit(0.0))
                free = F.coalesce(F.sum(F.when(~full, F.col("weight"))).over(value), F.lit(0.0))
                # Full cells keep what they give; if that alone is too much, all give less.
                factor = (F.when(target <= fixed, F.coalesce(F.try_divide(target, fixed + free), F.lit(0.0)))
                          .when(free > 0, F.try_divide(target - fixed, free)).otherwise(1.0))
                cells = cells.withColumn("weight", F.when(full & (factor < 1), limit).otherwise(F.col("weight")) * factor)
        cells = materialize(cells, "raked")
        given = F.least("weight", limit)
        off = lambda d: F.abs(F.try_divide(F.sum(given).over(Window.partitionBy(d)), F.col(f"target_{d}")) - 1).alias(d)
        gaps = gather(cells, dimensions[0]).select(*map(off, dimensions))
        worst = gaps.agg(F.max(F.greatest(*dimensions))).first()[0]
        if worst is None or worst <= tolerance or worst > 0.999 * before:
            break
        before = worst
    return cells.withColumn("weight", F.least("weight", limit))


def fit_mixture(rows: DataFrame, targets: DataFrame | None = None, share: float = 0.5, power: float = 0.7) -> DataFrame:
    """The cells of ``rows`` with the tokens that each should give (``weight``) of those that it has (``tokens``).

    ``rows`` has the dimensions and ``n_tokens``.  ``share`` is the part of all
    tokens to draw.  ``targets`` gives shares of the drawn tokens as
    ``dimension``, ``value``, ``share``; values that it doesn't name are left
    out, and dimensions that it doesn't name lift their rare values by ``power``.
    """
    cells = materialize(rows.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("tokens")), "cells")
    wanted = share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    named = {r[0] for r in targets.select("dimension").distinct().collect()} if targets else set()
    for d in DIMENSIONS:
        if d in named:
            mine = targets.where(F.col("dimension") == d)
            total = mine.agg(F.sum("share")).first()[0]
            aimed = mine.groupBy("value").agg((F.sum("share") * wanted / total).cast("double").alias("target"))
        else:
            aimed = temper(cells, d, power, wanted)
        cells = cells.join(aimed, F.col(d).eqNullSafe(F.col("value")), "left").drop("value").withColumnRenamed("target", f"target_{d}")
    cells = cells.fillna(0.0, [f"target_{d}" for d in DIMENSIONS])
    return rake(cells, DIMENSIONS, most="tokens")


def mixture_report(cells: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """For each value of each dimension its target, the tokens expected from the draw, and whether they meet it."""
    report = None
    for d in DIMENSIONS:
        part = cells.groupBy(F.lit(d).alias("dimension"), F.col(d).alias("value")).agg(
            F.first(f"target_{d}").alias("target"), F.sum("tokens").alias("tokens"), F.sum("weight").alias("expected"))
        report = part if report is None else report.unionByName(part)
    return report.withColumn("met", F.abs(F.col("expected") - F.col("target")) <= F.col("target") * tolerance)


def mixture_rows(docs: DataFrame, topic: Column | None = None) -> DataFrame:
    """Every document (``doc``, all its columns) with its source, language and topic and its number of tokens."""
    return docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), F.col("source"), F.col("lang"),
                       (word_topic(F.col("text")) if topic is None else topic).alias("topic"),
                       F.greatest(token_count(F.col("text")), F.lit(1)).alias("n_tokens"))


def draw_mixture(docs: DataFrame, topic: Column | None = None, share: float = 0.5, power: float = 0.7, seed: int = 7,
                 targets: DataFrame | None = None) -> DataFrame:
    """Every document with its cell, its probability and whether it is drawn.

    ``docs`` needs ``doc_id``, ``text``, ``source`` and ``lang``.  The result has
    ``doc`` (all columns), the three dimensions, ``n_tokens``, ``probability`` and
    ``drawn``.  For ``targets``, ``share`` and ``power`` see ``fit_mixture``.

    The draw depends on the id and ``seed`` alone, so it is the same on every run;
    rows that repeat an id are drawn together, rows without one by their text.
    A null source or language is a value like any other.  Texts without words
    count as one token, so that they are drawn with their cell.
    """
    rows = mixture_rows(docs, topic)
    cells = fit_mixture(rows, targets, share, power)
    chance = cells.select(*(F.col(d).alias(f"of_{d}") for d in DIMENSIONS), (F.col("weight") / F.col("tokens")).alias("probability"))
    same = F.lit(True)
    for d in DIMENSIONS:
        same &= F.col(d).eqNullSafe(F.col(f"of_{d}"))
    key = F.coalesce(F.col("doc.doc_id").cast("string"), F.col("doc.text"))
    uniform = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 53)) / float(1 << 53)
    return rows.join(bounded_broadcast(chance), same).select(
        "doc", *DIMENSIONS, "n_tokens", "probability", (uniform < F.col("probability")).alias("drawn"))


def sample_mixture(docs: DataFrame, **settings) -> DataFrame:
    """The documents that ``draw_mixture`` draws, with all their columns."""
    return draw_mixture(docs, **settings).where("drawn").select("doc.*")
