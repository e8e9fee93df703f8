"""Queries that run each corpus operator on its full input table, given a Spark session and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from decant.llm import recipe
from decant.llm.decontamination import find_contamination
from decant.llm.descent import NNDescentSettings
from decant.llm.embeddings import find_near_duplicate_vectors
from decant.llm.extraction import extract_main_text
from decant.llm.minhash import find_near_duplicate_groups
from decant.llm.recipe import read_table
from decant.llm.recompression import remove_repeated_windows
from decant.llm.repeats import remove_repeated_bytes


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each page, excluding menus, adverts and comments."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label links at a cosine threshold of 0.98, its group and the audited recall."""
    result = find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), NNDescentSettings(threshold=0.98)
    )
    return result.groups.withColumn("audited_recall", lit(result.recall))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and predicted class, and whether its label was held out."""
    documents = read_table(spark, data_dir, "documents")
    scored = recipe.train_quality_model(documents, data_dir).classify(
        documents, recipe.QUALITY_THRESHOLD
    )
    return scored.select(
        "doc_id", recipe.has_held_out_label().alias("held_out"), "score", "predicted"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into cost-balanced training sequences, returning one row per piece."""
    return recipe.build_packing_plan(read_table(spark, data_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages seen in earlier documents, and hash the remaining text."""
    deduped = remove_repeated_windows(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window=50
    )
    single_spaced = trim(
        regexp_replace(regexp_replace("kept_text", r"[\x09-\x0D]", " "), "  +", " ")
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2(single_spaced, 256).alias("kept_sha256")
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in previously seen 100-byte substrings, and hash the remaining bytes."""
    deduped = remove_repeated_bytes(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        min_length=100,
    )
    n_spans = size("removed").cast("long")
    digest = sha2("kept_bytes", 256)
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at 0.85 Jaccard similarity on five-word shingles and flag the document to keep."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), similarity=0.85, shingle_words=5
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and minimum match distance."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "contaminated",
        size("matches").cast("long").alias("n_items"),
        array_min("matches.distance").alias("min_distance"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("items"),
    )
