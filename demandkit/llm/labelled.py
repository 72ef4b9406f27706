"""A bounded set of labelled documents as n-gram histograms, for fitting quality models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.llm import words
from demandkit.llm.workers import map_arrow


def labelled_histograms(docs: DataFrame, labels: DataFrame, most: int, buckets: int) -> DataFrame:
    """``label``, ``part`` (0 to 4, by a hash of the id) and ``grams`` of at most ``most`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows without
    either are left out.  The documents are those with the smallest hashes of
    their ids, so the choice is the same on every run and on any cluster.
    """
    order = F.xxhash64("doc_id")
    picked = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
              .groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
              .orderBy(order, "doc_id").limit(most).withColumn("part", F.pmod(order, F.lit(5)).cast("int")))

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        rows = words.histograms(*words.flat(part.column("text")), buckets)
        at = np.arange(0, rows.size + 1, buckets, dtype=np.int32)
        return pa.record_batch([part.column("label"), part.column("part"),
                                pa.ListArray.from_arrays(at, rows.astype(np.float64).ravel())],
                               names=["label", "part", "grams"])

    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("label", "part", "text")
    return map_arrow(texts, words.map_text(work), "label double, part int, grams array<double>")
