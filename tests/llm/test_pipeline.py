"""End-to-end tests for the corpus pipeline and the digests computed by the named queries."""

import hashlib
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from decant.llm import queries, recipe
from decant.llm.tokens import tokenizer_path
from tests.builders import create_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import generate_words, with_conflicting_columns


def write_tables(spark, data_dir, texts, labels=(), items=()) -> str:
    rows = [(doc_id, text, "en", None, len(text or "")) for doc_id, text in texts]
    docs_df = create_df(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        rows,
    )
    with_conflicting_columns(docs_df).coalesce(2).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, "doc_id long, quality int", labels).coalesce(1).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_df(spark, "item_id long, text string", items).coalesce(1).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(9)
    clean = {doc_id: " ".join(generate_words(rng, 200)) for doc_id in range(40)}
    unique_text = " ".join(generate_words(rng, 150))
    benchmark_item = " ".join(generate_words(rng, 30))
    passage = " ".join(clean[2].split()[20:90])
    # Inject synthetic spam, duplicates and a leaked benchmark item.
    spam = {
        doc_id: " ".join(f"{word}$$$" for word in generate_words(rng, 90))
        for doc_id in range(100, 130)
    }
    injected = {
        200: clean[0],
        201: clean[1] + " more",
        202: f"{unique_text}\n{passage}",
        203: passage,
    }
    injected[204] = f"{' '.join(generate_words(rng, 150))} {benchmark_item}"
    edge_cases = [(300, None), (301, ""), (None, clean[3]), (4, clean[4])]
    labels = [(doc_id, 1) for doc_id in [*range(30), 300, 301]] + [
        (doc_id, 0) for doc_id in range(100, 125)
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        [*(clean | spam | injected).items(), *edge_cases],
        labels,
        [(1, benchmark_item)],
    )

    docs_df = recipe.read_table(spark, data_dir, "documents")
    expected = clean | spam | injected | dict(edge_cases)
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [spam, [200, 201], [203], [204]]
    ):
        stage(spark, docs_df, data_dir).write.parquet(f"{tmp_path}/{name}")
        schema = docs_df.schema
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        }
        expected |= {202: unique_text} if name == "substring_dedup" else {}
        assert docs_df.schema == schema
        assert_same_rows(
            docs_df.select(
                "doc_id", "text", "n_chars", "score", "n_removed"
            ).distinct(),
            [
                (doc_id, text, len(text or ""), "other", "other")
                for doc_id, text in expected.items()
            ],
        )

    tokenizer = Tokenizer.from_file(tokenizer_path(recipe.TOKENIZER))
    token_counts_df = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
        .groupBy("doc_id")
        .sum("length")
    )
    assert_same_rows(
        token_counts_df,
        [
            (doc_id, len(tokenizer.encode(text or "").ids) + 1)
            for doc_id, text in expected.items()
        ],
    )


def test_empty_inputs_return_no_sequences(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))
    assert packed_df.columns[:7] == [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    assert packed_df.isEmpty()


@pytest.fixture(scope="module")
def two_documents(spark, tmp_path_factory):
    passage = " ".join(f"w{i:02}" for i in range(50))
    return passage, write_tables(
        spark,
        tmp_path_factory.mktemp("two"),
        [(1, passage), (2, f"\té \x0b b\n{passage}\nc\r\n")],
    )


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_repeated_passage_removal_hashes_remaining_words(spark, two_documents):
    passage, data_dir = two_documents
    assert sorted(collect_rows(queries.repeated_passage_removal(spark, data_dir))) == [
        (1, 50, 0, sha256_hex(passage)),
        (2, 53, 50, sha256_hex("é b c")),
    ]


def test_repeated_byte_removal_hashes_remaining_bytes(spark, two_documents):
    passage, data_dir = two_documents
    expected = [
        (1, 199, 0, 0, sha256_hex(passage)),
        (2, 211, 199, 1, sha256_hex("\té \x0b b\n\nc\r\n")),
    ]
    assert (
        sorted(collect_rows(queries.repeated_byte_removal(spark, data_dir))) == expected
    )
