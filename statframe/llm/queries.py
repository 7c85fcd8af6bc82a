"""Corpus queries over a folder of tables: thin callers of the operators in this package."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import filter_audit, infill, licenses, line_dedup, mixing, packing, quality, simhash, token_files, toxicity, vector_search, warc
from .storage import new_path, save


def load(spark: SparkSession, base: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packing.pack_documents(load(spark, base, "documents"), tokenizer_file(), 2048)


def repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """For every document, the places of the lines that repeat a line kept elsewhere."""
    marked = line_dedup.mark_repeated_lines(load(spark, base, "documents").select("doc_id", "text"))
    return marked.select("row.doc_id", "removed")


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """All pages written to WARC archives, as read back from them."""
    index = warc.write_archives(load(spark, base, "pages"), new_path(spark, "archives"), date="2024-01-01T00:00:00Z")
    return warc.read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    judged = quality.judge_documents(load(spark, base, "documents"), load(spark, base, "labels"))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(load(spark, base, "documents"), shingle_words=3, radius=2)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids is held out from learning."""
    documents = load(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    machine = toxicity.learn_toxicity(documents, load(spark, base, "labels").where(~held_out))
    scores = toxicity.score_documents(documents, machine)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    vectors = load(spark, base, "embeddings").select("vec_id", vector_search.scaled(F.col("embedding")).alias("vector"))
    return vector_search.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    documents = load(spark, base, "documents")
    copies = mixing.copies_for_mix(documents, mixing.alternating_weights(documents))
    return copies.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licences stated in every document."""
    return licenses.scan_licenses(load(spark, base, "documents"))


def infilling_examples(spark: SparkSession, base: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: its cuts, and digests of the example and of the text rebuilt from it."""
    made = infill.fill_in_middle(load(spark, base, "documents"))
    restored = infill.restored_text(F.col("form"), F.col("output"))
    sha256 = lambda text: F.sha2(text.cast("binary"), 256)
    units = [F.col(f"{part}_units").alias(f"{part}_chars") for part in ("prefix", "middle")]
    return made.select("doc_id", "n", "form", *units, sha256(F.col("output")).alias("output_sha256"), sha256(restored).alias("restored_sha256"))


def filter_interactions(spark: SparkSession, base: str) -> DataFrame:
    """What five filters remove per source, for every order of them.

    A: under 200 words; B: under half of the words are different; C: over 2 %
    capital letters; D: a symbol of ``#$%&*|``; E: the text of an earlier document.
    """
    text = F.coalesce("text", F.lit(""))
    texts = load(spark, base, "documents").select("doc_id", F.coalesce("source", F.lit("")).alias("source"), text.alias("text"))
    words = texts.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    n = F.size("words")
    failing = words.select(
        "doc_id", "source", F.sha2(F.col("text").cast("binary"), 256).alias("digest"),
        (n < 200).alias("short"),
        (100 * F.size(F.array_distinct("words")) < 50 * n).alias("repetitive"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")) > 2 * F.length("text")).alias("capitals"),
        F.col("text").rlike(r"[#$%&*|]").alias("symbols"),
    )
    labels = load(spark, base, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = filter_audit.mark_repeats(save(failing.join(labels, "doc_id", "left"), "failures"), "digest", "doc_id")
    filters = {"A": F.col("short"), "B": F.col("repetitive"), "C": F.col("capitals"), "D": F.col("symbols"), "E": F.col("repeats")}
    losses = {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")}
    return filter_audit.audit_filters(rows, F.col("source"), filters, losses, F.col("times"))


def token_archive(spark: SparkSession, base: str) -> DataFrame:
    """All documents written as token ids, each ended by id 2, as read back from the files."""
    index = token_files.write_ids(load(spark, base, "documents"), new_path(spark, "token-ids"), tokenizer_file("byte_bpe_50k.json"), end_id=2)
    ids = F.col("ids")
    return token_files.read_ids(index).select("doc_id", "start", (F.octet_length(ids) / 4).cast("long").alias("n_tokens"), F.crc32(ids).alias("ids_crc32"))
