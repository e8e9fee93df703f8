"""A text quality classifier based on random-indexing word vectors.

Each word, bigram and word form is hashed to a sparse *index vector* with one +1 and one -1. A word's
*context vector* is the sum of its neighbours' index vectors across the corpus, so words used in similar
contexts get similar vectors without training. Word vectors are pooled into one feature vector per document,
which a two-layer network maps to a calibrated probability.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from decant.llm.arrays import GOLDEN_RATIO_64, mix64
from decant.llm.network import Network, fit_network
from decant.llm.tasks import (
    Columns,
    bounded_sample,
    map_texts,
    sum_over_texts,
    text_bytes,
    make_text_udf,
)
from decant.llm.words import Words

# Words are hashed into 2**_WORD_BITS context vectors, capping the model at 4 MB regardless of corpus size.
_WORD_BITS = 15
_CONTEXT_WIDTH = 32
_INDEX_WIDTH = 128
_POOLED_WIDTH = _CONTEXT_WIDTH + 2 * _INDEX_WIDTH + 8

# Number of words per batch when summing the context vectors of a long text.
_POOLING_WORDS = 8192


class QualityModel(NamedTuple):
    """Corpus context vectors and the classifier trained on top of them."""

    context_vectors: Broadcast
    network: Network

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1, using the full text as the only input. Null is scored as empty text."""
        vectors_bc, network = self
        return make_text_udf(
            lambda texts: network.probabilities(
                compute_pooled_vectors(texts, vectors_bc.value)
            ),
            "double",
        )(text)

    def classify(
        self, documents: DataFrame, threshold: float = 0.7, text: str = "text"
    ) -> DataFrame:
        """Add the columns ``score`` and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

        Existing columns with these names are replaced and all others pass through. Rows are scored
        independently, including duplicates and null ids. No shuffle is required.
        """
        scored = documents.withColumn("score", self.score(text))
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 20_000,
    hidden_units: int = 32,
    steps: int = 1500,
    doc_id: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Compute word vectors from all documents and train the network on at most ``max_examples`` labelled ones.

    Labels other than 0 and 1, null ids and labels with no matching document are ignored. Duplicate rows count
    as one example, and a document with both labels contributes one example per class. If either class is
    missing (e.g. with empty input), the model predicts the smoothed positive class prior for every text.
    """
    texts = documents.select(col(doc_id).alias("doc_id"), text_bytes(text))
    vectors_bc = documents.sparkSession.sparkContext.broadcast(
        compute_context_vectors(texts.select("text"))
    )

    parsed_labels = labels.select(
        col(doc_id).alias("doc_id"), col(label).try_cast("double").alias("label")
    )
    valid_labels = (
        parsed_labels.filter("label IN (0, 1)")
        .distinct()
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = broadcast(bounded_sample(valid_labels, "doc_id", max_examples))

    def extract_features(chunk: pa.RecordBatch, chunk_texts: list[bytes]) -> Columns:
        pooled = [
            row.tobytes()
            for row in compute_pooled_vectors(chunk_texts, vectors_bc.value)
        ]
        return {"doc_id": chunk["doc_id"], "label": chunk["label"], "pooled": pooled}

    id_type = texts.schema["doc_id"].dataType.simpleString()
    features = map_texts(
        texts.join(sampled_labels, "doc_id"),
        extract_features,
        f"doc_id {id_type}, label double, pooled binary",
    )
    examples = (
        features.distinct().orderBy(features.columns).limit(max_examples).toArrow()
    )
    inputs = np.frombuffer(
        b"".join(examples["pooled"].to_pylist()), np.float32
    ).reshape(-1, _POOLED_WIDTH)
    return QualityModel(
        vectors_bc,
        fit_network(inputs, examples["label"].to_numpy(), hidden_units, steps),
    )


def compute_context_vectors(texts: DataFrame) -> np.ndarray:
    """Return the L2-normalised sum of adjacent words' index vectors across ``texts`` for each word hash bucket."""

    def add_neighbours(sums: np.ndarray, chunk_texts: list[bytes]) -> None:
        words = Words(chunk_texts)
        hashes = words.hashes()
        text_indices = words.texts()
        same_text = (text_indices[1:] == text_indices[:-1]).astype(np.int32)
        row_offsets = _word_bucket_indices(hashes) * _CONTEXT_WIDTH
        for positions, increments in zip(
            _index_vector_positions(hashes, _CONTEXT_WIDTH), (same_text, -same_text)
        ):
            np.add.at(sums.reshape(-1), row_offsets[1:] + positions[:-1], increments)
            np.add.at(sums.reshape(-1), row_offsets[:-1] + positions[1:], increments)

    sums = sum_over_texts(
        texts, add_neighbours, (1 << _WORD_BITS, _CONTEXT_WIDTH), np.int32
    )
    return (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)).astype(
        np.float32
    )


def compute_pooled_vectors(
    texts: list[bytes], context_vectors: np.ndarray
) -> np.ndarray:
    """Return one feature row per text: the mean context vector, mean word-form index vectors and their norms.

    Word forms (a word's first and last bytes) provide signal even for rare words. Index vectors are nearly
    orthogonal, so the squared norm of their sum measures word and bigram repetition. The remaining features
    are the text length and the fraction of words that repeat the previous word.
    """
    words = Words(texts)
    hashes = words.hashes()
    row_offsets = words.texts() * _INDEX_WIDTH
    word_counts = np.maximum(words.counts, 1)[:, None]

    def sum_index_vectors(keys: np.ndarray) -> np.ndarray:
        positive_counts, negative_counts = (
            np.bincount(row_offsets + positions, minlength=len(texts) * _INDEX_WIDTH)
            for positions in _index_vector_positions(keys, _INDEX_WIDTH)
        )
        return (positive_counts - negative_counts).reshape(-1, _INDEX_WIDTH)

    context_sums = np.zeros((len(texts), _CONTEXT_WIDTH))
    buckets = _word_bucket_indices(hashes)
    ones = np.ones(_POOLING_WORDS, np.float32)
    for context_sum, text_start, text_end in zip(
        context_sums, words.offsets[:-1].tolist(), words.offsets[1:].tolist()
    ):
        for start in range(text_start, text_end, _POOLING_WORDS):
            batch_buckets = buckets[start : min(text_end, start + _POOLING_WORDS)]
            context_sum += ones[: len(batch_buckets)] @ context_vectors.take(
                batch_buckets, axis=0
            )

    features = [context_sums / word_counts, np.log(word_counts) / 8]
    byte_hashes = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_RATIO_64)
    for boundary_bytes in (words.codes[words.starts], words.codes[words.ends - 1]):
        mean = sum_index_vectors(byte_hashes.take(boundary_bytes)) / word_counts
        features += [
            mean,
            np.linalg.norm(mean, axis=1, keepdims=True) - np.sqrt(2 / word_counts),
        ]
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.offsets[:-1][words.counts > 0]] = 0
    adjacent_repeats = np.bincount(
        row_offsets[hashes == prev_hashes] // _INDEX_WIDTH, minlength=len(texts)
    )
    features.append(np.sqrt(adjacent_repeats[:, None] / word_counts))
    for ngram_hashes in (hashes, mix64(prev_hashes * GOLDEN_RATIO_64 + hashes)):
        repetition = (sum_index_vectors(ngram_hashes) ** 2).sum(
            axis=1, keepdims=True
        ) / (2 * word_counts)
        features += [
            np.log1p(repetition) / 4,
            np.sqrt(np.maximum(repetition - 1, 0) / word_counts),
        ]
    return np.hstack(features, dtype=np.float32)


def _word_bucket_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _WORD_BITS)).view(np.int64)


def _index_vector_positions(
    hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each index vector's distinct +1 and -1 positions in ``[0, width)``. ``width`` must be a power of two."""
    bits = hashes.view(np.int64)
    positive_positions = bits & (width - 1)
    return positive_positions, positive_positions ^ ((bits >> 16) & (width - 1) | 1)
