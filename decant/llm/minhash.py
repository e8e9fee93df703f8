"""Near-duplicate document detection using an inverted index over MinHash signature coordinates.

1. Deduplicate documents by shingle set, so exact duplicates add no further work.
2. Add each document to a posting list for every (coordinate, value) in its signature. Candidate pairs collide
   in enough lists, which implies a collision within their *prefixes* (each document's few shortest lists).
3. Generate pairs from prefix lists only, and count the remaining collisions from the two signatures. Prune a
   pair once it cannot reach the threshold or is found to collide in a shorter list.
4. Verify candidates against their full shingle sets, unless they are already connected.

Long posting lists are first pruned using their most representative member, the hub (:mod:`decant.llm.hubs`).
Only the unresolved members are compared further, in tiles of bounded size.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    lit,
    log,
    posexplode,
    size,
    struct,
    xxhash64,
)

from decant.llm.arrays import (
    to_list_array,
    list_lengths,
    lengths_to_offsets,
    parent_indices,
)
from decant.llm.documents import select_texts_with_id, deduplicate_by_id
from decant.llm.hubs import choose_hubs, prune_posting_lists
from decant.llm.shingles import (
    COORDINATE_BITS,
    are_similar,
    required_matches,
    compute_shingle_sets,
    compute_signatures,
    unpack_shingle_sets,
)
from decant.llm.tasks import Columns, map_batches, map_groups, map_texts
from decant.llm.tiles import BOTH, iter_tile_pairs, tiled
from decant.operators.components import connected_components_by_min_node
from decant.storage.scratch import ScratchSpace, scratch_tables

# Number of pairs per collision-counting batch, and number of coordinates compared between pruning checks.
_PAIR_BATCH_SIZE = 1 << 13
_SKIP_STRIDE = 32


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    num_hashes: int = 96,
    false_negative_rate: float = 1e-6,
    block_rows: int = 256,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group near-duplicate documents, returning one row per id: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked if their shingle sets (:func:`~decant.llm.shingles.compute_shingle_sets`) have a Jaccard
    similarity of at least ``similarity``. ``component_id`` is the smallest id in the connected component, and
    that document is marked ``kept``. There are no false positives. A pair exactly at the threshold is missed
    with probability at most ``false_negative_rate``, and more similar pairs far less often. ``block_rows``
    bounds the work per task and does not affect the groups.

    Texts that are null or contain no words have no shingles and are never linked. For duplicate ids, the
    greatest text is used. Rows with a null id are dropped, other columns are ignored, and empty input returns
    no rows.
    """
    if not (
        0 < similarity <= 1
        and shingle_words > 0
        and 0 < num_hashes <= COORDINATE_BITS + 1
    ):
        raise ValueError(
            "Expected a similarity in (0, 1], at least one word, and 1 to 256 coordinates."
        )
    texts = select_texts_with_id(
        deduplicate_by_id(documents, doc_id, text), doc_id, text
    )
    min_matches = required_matches(num_hashes, similarity, false_negative_rate)
    threshold = Fraction(similarity).limit_denominator(10**6)

    with scratch_tables(documents.sparkSession) as scratch:
        signatures = scratch.store(
            _build_signature_table(texts, shingle_words, num_hashes)
        )
        unique_docs = scratch.store(
            signatures.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles")
            .agg(F.min("doc_id").alias("doc_id"), first("signature").alias("signature"))
        )
        postings = scratch.store(
            _build_prefix_postings(unique_docs, min_matches, scratch)
        )
        shingle_sets = scratch.store(
            _build_shingle_table(
                texts.join(postings, "doc_id", "left_semi"), shingle_words
            )
        )
        tiles, hub_links = _build_tiles_and_hub_links(
            postings, shingle_sets, threshold, block_rows, scratch
        )
        candidates = _count_collisions(tiles, num_hashes, min_matches, threshold)
        components = connected_components_by_min_node(
            hub_links.union(
                _verify_candidates(candidates.join(shingle_sets, "doc_id"), threshold)
            )
        )

        doc_components = unique_docs.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        by_digest = scratch.store(
            doc_components.select(
                "digest", coalesce("component", "doc_id").alias("component")
            )
        )
        groups = signatures.join(by_digest, "digest", "left").withColumn(
            "component_id", coalesce("component", "doc_id")
        )
        return scratch.keep(
            groups.selectExpr(
                "doc_id", "n_shingles", "component_id", "doc_id = component_id AS kept"
            )
        )


def drop_near_duplicates(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Keep one document per group from :func:`find_near_duplicate_groups`.

    Rows with a null id are retained, and all columns are preserved.
    """
    documents = deduplicate_by_id(documents, doc_id, text)
    groups = find_near_duplicate_groups(documents, doc_id=doc_id, text=text, **options)
    duplicate_ids = groups.filter("NOT kept").select(col("doc_id").alias("dropped_id"))
    return documents.join(
        duplicate_ids, documents[doc_id] == duplicate_ids["dropped_id"], "left_anti"
    )


def _build_signature_table(
    texts: DataFrame, shingle_words: int, num_hashes: int
) -> DataFrame:
    def compute_chunk_signatures(
        chunk: pa.RecordBatch, chunk_texts: list[bytes]
    ) -> Columns:
        shingles, offsets = compute_shingle_sets(chunk_texts, shingle_words)
        sizes = np.diff(offsets)
        signatures = compute_signatures(shingles, offsets, num_hashes).ravel()
        return {
            "doc_id": chunk["doc_id"],
            "n_shingles": sizes,
            "digest": list(
                map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1]))
            ),
            "signature": to_list_array(
                signatures, num_hashes * lengths_to_offsets(sizes > 0)
            ),
        }

    return map_texts(
        texts,
        compute_chunk_signatures,
        "doc_id long, n_shingles long, digest binary, signature array<long>",
    )


def _build_shingle_table(texts: DataFrame, shingle_words: int) -> DataFrame:
    def compute_chunk_shingles(
        chunk: pa.RecordBatch, chunk_texts: list[bytes]
    ) -> Columns:
        shingles, offsets = compute_shingle_sets(chunk_texts, shingle_words)
        return {
            "doc_id": chunk["doc_id"],
            "shingles": [part.tobytes() for part in np.split(shingles, offsets[1:-1])],
        }

    return map_texts(texts, compute_chunk_shingles, "doc_id long, shingles binary")


def _build_prefix_postings(
    unique_docs: DataFrame, min_matches: int, scratch: ScratchSpace
) -> DataFrame:
    """Return one posting per document and prefix list, with the signature and the ``shorter`` lists' coordinates.

    Singleton lists sort first in every prefix and need no postings. A list with the same members as the
    previous one is also skipped, since all its pairs are already covered.
    """
    postings = unique_docs.select("doc_id", explode("signature").alias("list"))
    list_stats = postings.groupBy("list").agg(
        count("*").alias("size"), bit_xor(xxhash64("doc_id")).alias("members")
    )
    typicality = F.sum(log("size")).alias("typicality")
    lists_by_doc = (
        postings.join(scratch.store(list_stats.filter("size > 1")), "list")
        .groupBy("doc_id")
        .agg(collect_list(struct("size", "members", "list")).alias("lists"), typicality)
        .filter(size("lists") >= min_matches)
    )
    prefixes = unique_docs.join(lists_by_doc, "doc_id").selectExpr(
        "doc_id",
        "n_shingles",
        "typicality",
        "transform(signature, value -> int(shiftright(value, 32))) AS signature",
        f"slice(sort_array(lists), 1, size(lists) - {min_matches - 1}) AS prefix",
    )
    return (
        prefixes.select("*", posexplode("prefix").alias("rank", "entry"))
        .filter("NOT entry.members <=> get(prefix, rank - 1).members")
        .selectExpr(
            "entry.list",
            "doc_id",
            "n_shingles",
            "typicality",
            "signature",
            f"transform(slice(prefix, 1, rank), shorter -> smallint(shorter.list & {COORDINATE_BITS})) AS shorter",
        )
    )


def _build_tiles_and_hub_links(
    postings: DataFrame,
    shingle_sets: DataFrame,
    similarity: Fraction,
    block_rows: int,
    scratch: ScratchSpace,
) -> tuple[DataFrame, DataFrame]:
    """Return the tiled postings and the verified hub links of long lists. Each short list forms a single tile."""
    hubs = scratch.store(choose_hubs(postings).filter(col("size") > block_rows))
    single_tile_cols = {"tile": col("list"), "side": lit(BOTH)}
    if hubs.isEmpty():
        return postings.withColumns(single_tile_cols), hubs.selectExpr(
            "hub AS a", "hub AS b"
        )
    pruned = prune_posting_lists(
        postings, hubs, shingle_sets, similarity, block_rows, scratch
    )
    remaining_postings = scratch.store(
        postings.join(pruned.members, ["list", "doc_id"])
    )
    long_list_tiles = tiled(remaining_postings, "list", "doc_id", block_rows, scratch)
    short_list_tiles = postings.join(hubs, "list", "left_anti").withColumns(
        single_tile_cols
    )
    return (
        short_list_tiles.union(long_list_tiles.select(short_list_tiles.columns)),
        pruned.links,
    )


def _count_collisions(
    tiles: DataFrame, num_hashes: int, min_matches: int, similarity: Fraction
) -> DataFrame:
    """Find candidate pairs by counting signature collisions within each tile.

    Return ``tile, doc_id, partners`` for every document in a pair. Each pair is listed under only one document.
    """

    def find_candidates(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[Columns]:
        signatures = batch["signature"].flatten().to_numpy().reshape(-1, num_hashes)
        sizes = batch["n_shingles"].to_numpy()
        in_shorter = np.zeros(signatures.shape, bool)
        in_shorter[
            parent_indices(list_lengths(batch["shorter"])),
            batch["shorter"].flatten().to_numpy(),
        ] = True
        candidate_pairs = []
        for pairs in map(
            np.stack,
            iter_tile_pairs(offsets, batch["side"].to_numpy(), _PAIR_BATCH_SIZE),
        ):
            min_sizes = np.minimum(*sizes[pairs])
            max_sizes = np.maximum(*sizes[pairs])
            pairs = pairs[
                :,
                min_sizes * similarity.denominator >= max_sizes * similarity.numerator,
            ]
            mismatches = np.zeros(pairs.shape[1], np.int64)
            for start in range(0, num_hashes, _SKIP_STRIDE):
                coords = slice(start, start + _SKIP_STRIDE)
                is_match = signatures[pairs[0], coords] == signatures[pairs[1], coords]
                mismatches += np.count_nonzero(~is_match, axis=1)
                keep = (mismatches <= num_hashes - min_matches) & ~(
                    is_match & in_shorter[pairs[0], coords]
                ).any(axis=1)
                pairs = pairs[:, keep]
                mismatches = mismatches[keep]
            candidate_pairs.append(pairs)
        left, right = np.hstack(candidate_pairs)
        paired_rows = np.flatnonzero(np.bincount(np.append(left, right)))
        partners = to_list_array(
            batch["doc_id"].take(right),
            np.append(np.searchsorted(left, paired_rows), len(left)),
        )
        yield {
            "tile": batch["tile"].take(paired_rows),
            "doc_id": batch["doc_id"].take(paired_rows),
            "partners": partners,
        }

    postings = tiles.select(
        "tile", "side", "doc_id", "n_shingles", "signature", "shorter"
    )
    return map_groups(
        postings,
        ["tile"],
        ["side", "doc_id"],
        find_candidates,
        "tile long, doc_id long, partners array<long>",
    )


def _verify_candidates(candidates: DataFrame, similarity: Fraction) -> DataFrame:
    """Return links ``(a, b)`` verified on the full shingle sets: a spanning forest per tile, not all similar pairs."""

    def verify_tiles(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        links = []
        for start, stop in zip(offsets, offsets[1:]):
            tile = batch[start:stop]
            doc_ids = tile["doc_id"].to_pylist()
            shingles = dict(zip(doc_ids, unpack_shingle_sets(tile["shingles"])))
            components = {doc: [doc] for doc in doc_ids}
            for a, partners in zip(doc_ids, tile["partners"].to_pylist()):
                for b in partners:
                    if components[a] is not components[b] and are_similar(
                        shingles[a], shingles[b], similarity
                    ):
                        links.append((a, b))
                        smaller, larger = sorted(
                            (components[a], components[b]), key=len
                        )
                        larger += smaller
                        components.update(dict.fromkeys(smaller, larger))
        yield {"a": [a for a, _ in links], "b": [b for _, b in links]}

    return map_groups(candidates, ["tile"], ["doc_id"], verify_tiles, "a long, b long")
