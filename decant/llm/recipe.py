"""Tables and settings shared by the named corpus queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from decant.llm.packing import pack_documents
from decant.llm.quality import QualityModel, fit_quality_model
from decant.llm.tokens import tokenizer_path

QUALITY_THRESHOLD = 0.7
TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def has_held_out_label() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out to evaluate the quality model."""
    return in_fold(2, 4)


def train_quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality model on ``documents``, excluding the held-out labels."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return fit_quality_model(documents, labels.filter(~has_held_out_label()))


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces = pack_documents(
        documents, tokenizer_path(TOKENIZER), END_ID, SEQUENCE_TOKENS, by_word=True
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )
