"""Small test corpora. All texts are synthetic, and some are intentionally malformed."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import create_df

Row = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "a b anchor block component component_id content contaminated count end id kept label list matches n_removed"
    " n_tokens offset predicted rank removed row score signature size spans start symbol tile token".split()
)


def create_documents_df(
    spark: SparkSession, rows: Sequence[Row], partitions: int = 3
) -> DataFrame:
    """Create a repartitioned documents DataFrame that includes every column in ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows).repartition(partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("other").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def generate_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [
        f"{rng.choice(['w', 'é', 'Long-winded'])}{rng.randrange(vocab_size)}"
        for _ in range(count)
    ]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random insertions, deletions or substitutions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], generate_words(rng, 1), [*generate_words(rng, 1), words[index]]]
        )
    return words


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def texts_by_id(rows: Iterable[Row]) -> dict[int, str]:
    """Map each non-null document ID to its lexicographically greatest text, ordered by ID."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def generate_repetitive_corpus(seed: int = 1) -> list[Row]:
    """Generate exact and near duplicates, a shared passage, repeating patterns, a very long text and edge cases."""
    rng = random.Random(seed)
    original = generate_words(rng, 300)
    passage = generate_words(rng, 70)
    long_doc = generate_words(rng, 40_000)
    texts = [" ".join(original)] * 20
    texts += [
        " ".join(apply_random_edits(rng, original, num_edits))
        for num_edits in range(1, 13)
    ]
    texts += [
        " ".join(generate_words(rng, 3 * n) + passage[n % 7 :] + generate_words(rng, n))
        for n in range(25)
    ]
    texts += [" ".join(passage[:size]) for size in (49, 50, 51)]
    texts += [
        " \t\n".join(passage) + "\r\n",
        "\u00a0".join(passage),
        " ".join(passage).upper(),
    ]
    texts += [
        "la " * 200,
        "la " * 50,
        "tra la " * 90,
        "x " + "la tra " * 60,
        "a" * 500,
        "a" * 100,
        "\0" * 150,
    ]
    texts += [
        " ".join(long_doc),
        " ".join(long_doc[3000:3100] + long_doc[30_000:39_000]),
        " ".join(generate_words(rng, 60) * 3),
    ]
    texts += [" ".join(rng.choices("ab", k=400)) for _ in range(4)]
    texts += [" ".join(generate_words(rng, 80)) for _ in range(10)] + [
        None,
        "",
        " \n",
        "one",
    ]
    doc_ids = rng.sample([-(2**62), 2**62, *range(-5, len(texts) - 7)], len(texts))
    rows = list(zip(doc_ids, texts))
    return [
        *rows,
        rows[0],
        rows[40],
        (rows[41][0], "A lesser text"),
        (None, texts[0]),
        (None, None),
    ]
