"""From raw documents to packed training sequences.

Each stage takes (spark, documents, folder of tables) and returns a DataFrame.
``run`` writes each stage's result and reads it for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.llm import line_dedup, mixing, packing, quality, simhash
from statframe.llm.queries import load, tokenizer_file
from statframe.llm.storage import save


def keep_good_documents(spark: SparkSession, documents: DataFrame, base: str) -> DataFrame:
    """Drop what the quality rules reject."""
    return quality.keep_good_documents(documents, load(spark, base, "labels"))


def remove_repeated_lines(spark: SparkSession, documents: DataFrame, base: str) -> DataFrame:
    """Keep one of each group of similar lines; drop documents of which no line is left.

    So documents without a text, or with an empty one, go too. ``n_chars`` is
    counted anew where the table has it.
    """
    rest = line_dedup.remove_repeated_lines(documents).where(F.btrim("text", F.lit(line_dedup.SPACES)) != "")
    if "n_chars" not in documents.columns:
        return rest
    return rest.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))


def keep_one_of_near_duplicates(spark: SparkSession, documents: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate component."""
    return simhash.keep_one_per_component(documents, shingle_words=3, radius=2)


def mix_sources(spark: SparkSession, documents: DataFrame, base: str) -> DataFrame:
    """Repeat documents until the sources have their target weights."""
    return mixing.mix_sources(documents, mixing.alternating_weights(documents))


def pack_sequences(spark: SparkSession, documents: DataFrame, base: str) -> DataFrame:
    """Pack the documents into sequences of at most 2048 tokens."""
    return packing.pack_documents(documents, tokenizer_file(), 2048)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate documents", keep_one_of_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents in ``base``."""
    documents = load(spark, base, "documents")
    for name, stage in STAGES:
        documents = save(stage(spark, documents, base), name.replace(" ", "-"))
    return documents
