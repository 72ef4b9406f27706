"""Jobs over whole tables: each takes ``(spark, folder)``, the folder holding one Parquet table per name.

A job applies one operator of this subpackage with the settings for
production and returns a row per document.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.llm import (bpe, fingerprints, language_model, license_scans, mixing, near_duplicates, neighbour_votes, quality_rules,
                           repeated_lines, repeated_passages, token_alignment, vector_codes)
from demandkit.session import bounded_broadcast, materialize, read_table


def multilingual_ranks() -> str:
    """Path of the multilingual rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def remainder(of: int) -> Column:
    """Remainder of a checksum of the document's id: splits the rows the same way everywhere."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(of))


def fingerprint_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike neighbours are.

    The edit replaces the last half of a text by as many characters from the
    start of the next document.
    """
    hashes = lambda text: F.transform(fingerprints.fingerprint(text), lambda x: x["hash"])
    digest = lambda marks: F.sha2(F.array_join(F.transform(marks, lambda x: F.hex(x)), ""), 256)
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = fingerprints.with_next(docs, {"marks": hashes})
    size = F.char_length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring("next_text", F.lit(1), half))
    rows = rows.select("doc_id", size.cast("long").alias("n_chars"), edited.alias("edited"), "marks", "next_marks")
    rows = rows.select("*", hashes(F.col("edited")).alias("edited_marks"))
    return rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       digest(F.col("marks")).alias("fingerprint"), digest(F.col("edited_marks")).alias("edited_fingerprint"),
                       fingerprints.likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
                       fingerprints.likeness(F.col("marks"), F.col("next_marks")).alias("near_next"))


def mixture_draw(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's cell, its probability under the target mixture, and whether it is drawn."""
    return mixing.draw_mixture(read_table(spark, folder, "documents")).select(
        "doc.doc_id", "source", "lang", "topic", "n_tokens", "probability", "drawn")


def neighbour_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and prediction of every document, learnt from two thirds of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(remainder(3) == 1, F.lit(False))
    model = neighbour_votes.train(docs, read_table(spark, folder, "labels").where(~held_out))
    return neighbour_votes.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def perplexity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model of six sevenths of them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(remainder(7) == 2, F.lit(False))
    model = language_model.train(docs.where(~held_out))
    return language_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score", "score")


def passage_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed because an earlier document has them, and a digest of the rest, per document."""
    left = repeated_passages.drop_repeated_passages(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near-duplicates of every document, and whether the document is the one that stays."""
    groups = near_duplicates.group_near_duplicates(read_table(spark, folder, "documents"), percent=80, width=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, calibrated quality score and verdict of every document."""
    docs = read_table(spark, folder, "documents")
    return quality_rules.judge(docs, quality_rules.train(docs, read_table(spark, folder, "labels")))


def line_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Lines before dropping, lines dropped and a digest of the remaining text, per document."""
    marked = repeated_lines.mark_common_lines(read_table(spark, folder, "documents"))
    return marked.select(
        F.col("doc.doc_id").alias("doc_id"),
        F.size("lines").cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
        F.sha2(repeated_lines.kept_text(), 256).alias("kept_sha256"),
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens, and digests of the token ids and of the text decoded from them, per document."""
    ranks = multilingual_ranks()
    tokens = bpe.encode(read_table(spark, folder, "documents").select("doc_id", "text"), ranks).drop("text")
    return bpe.decode(tokens, ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Common licence notices, labels of all licences found and how freely a text may be used, per document."""
    common = F.filter("notices", lambda x: x["phrase"].isin(*license_scans.COMMON_NOTICES))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    at = F.transform("common", lambda x: x["word"])
    return (license_scans.scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
            .withColumn("common", common)
            .select("doc_id", "n_words", F.size("common").cast("long").alias("n_base"),
                    F.array_min(at).alias("first_word"), F.array_max(at).alias("last_word"),
                    joined(F.transform("common", lambda x: x["label"])).alias("base_labels"),
                    F.array_join("labels", ",").alias("labels"), "score"))


def vector_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every usable vector, the error of its label, and a digest of the codebooks."""
    coded, books = vector_codes.compress(read_table(spark, folder, "embeddings").select("vec_id", "label", "embedding"))
    coded = materialize(coded, "coded-vectors")
    labels = coded.groupBy(F.col("label").alias("same")).agg(F.try_sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(str(x) for book in books.books for x in book.ravel()).encode()).hexdigest()
    return (coded.join(bounded_broadcast(labels), F.col("label").eqNullSafe(F.col("same")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def alignment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers cut every document, and how common the pairs of their tokens are in all documents."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = token_alignment.align(read_table(spark, folder, "documents").select("doc_id", "text"), *files)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    n_groups = F.when(F.col("n_a") > 0, F.regexp_count("groups", F.lit(";")) + 1).otherwise(0)
    aligned = materialize(aligned.select("doc_id", "n_a", "n_b", n_groups.cast("long").alias("n_groups"), "links",
                                         digest.alias("groups_sha256")), "token-links")
    return token_alignment.rate_links(aligned, token_alignment.count_links(aligned, *files), *files).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
