"""Corpus pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages except the
last preserve their input columns. Null text is treated as empty, rows with a null id are never treated as
duplicates, rows that share an id are deduplicated, and an empty table produces no sequences.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, length, struct, when

from decant.llm import recipe
from decant.llm.decontamination import decontaminate
from decant.llm.minhash import drop_near_duplicates
from decant.llm.recompression import remove_repeated_windows
from decant.session import new_scratch_path
from decant.storage.scratch import scratch_tables


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality classifier score is below the threshold."""
    return docs.filter(
        recipe.train_quality_model(docs, sf_dir).score("text")
        >= recipe.QUALITY_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (at least 80% similarity on five-word shingles), keeping the smallest id per group."""
    return drop_near_duplicates(docs, similarity=0.8, shingle_words=5)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that appear in an earlier document, and drop documents that become empty."""
    other_columns = struct("*").dropFields("text").alias("others")
    has_text = isnotnull("text").alias("has_text")
    deduped_df = remove_repeated_windows(
        docs.select("doc_id", "text", has_text, other_columns), window=50
    )
    updated_columns = {
        "text": when(col("has_text"), col("kept_text")),
        "n_chars": when(col("n_removed") > 0, length("kept_text")).otherwise(
            col("others.n_chars")
        ),
    }
    remaining_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    return remaining_df.select(
        *(
            updated_columns.get(name, col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or near match of a benchmark item."""
    return decontaminate(docs, recipe.read_table(spark, sf_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their chunks into cost-balanced sequences."""
    return recipe.build_packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in shared storage.

    Intermediate outputs are deleted; only the final output is retained.
    """
    docs = recipe.read_table(spark, sf_dir, "documents")
    output_path = new_scratch_path(spark, "corpus")
    *cleaning_stages, (_, last_stage) = STAGES
    with scratch_tables(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        last_stage(spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "data",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), arguments.data).write.parquet(
        arguments.output
    )
