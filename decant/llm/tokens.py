"""Encode texts as token IDs using a ``tokenizers`` vocabulary file."""

import os
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from decant.llm.arrays import lengths_to_offsets, concat_ranges
from decant.llm.words import Words

# The word cache uses at most 64 MB per worker and is reset when the token ID pool fills up.
_CACHE_SLOTS = 1 << 21
_POOL_IDS = 1 << 23
_WORDS_PER_CALL = 256


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes whole texts, without special tokens, truncation or padding."""

    def __init__(self, definition: str) -> None:
        # Disable tokenizer parallelism by default because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and each text's offset into them."""
        decoded = [text.decode(errors="replace") for text in texts]
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            list(map(len, ids))
        )


class WordEncoder(Encoder):
    """Encodes each distinct word once and caches its token IDs, keyed by the word's 64-bit hash.

    Much faster than :class:`Encoder`, but produces the same IDs only if the tokenizer splits on whitespace
    and discards it.
    """

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self._hashes = np.zeros(_CACHE_SLOTS, np.uint64)
        self._places = np.zeros(_CACHE_SLOTS, np.int64)
        self._pool = np.empty(_POOL_IDS, np.uint32)
        self._used = 0

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if self._used > 0.9 * _POOL_IDS:
            self._hashes[:], self._used = 0, 0
        words = Words(texts)
        hashes = words.hashes()
        slots = hashes.view(np.int64) & (_CACHE_SLOTS - 1)
        # Each span packs a word's pool offset into the upper 32 bits and its token count into the lower 32.
        spans = self._places[slots]
        misses = np.flatnonzero(self._hashes[slots] != hashes)
        _, first_idx, inverse_idx = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        new_idx = misses[first_idx]
        spans[misses] = self._pooled(words, new_idx)[inverse_idx]
        new_idx = new_idx[np.unique(slots[new_idx], return_index=True)[1]]
        self._hashes[slots[new_idx]], self._places[slots[new_idx]] = (
            hashes[new_idx],
            spans[new_idx],
        )
        lengths = spans & 0xFFFFFFFF
        return (
            self._pool[concat_ranges(spans >> 32, lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )

    def _pooled(self, words: Words, indices: np.ndarray) -> np.ndarray:
        """Encode the words at ``indices``, append their token IDs to the pool and return their packed spans."""
        bounds = zip(words.starts[indices].tolist(), words.ends[indices].tolist())
        decoded = [
            words.data[start:end].decode(errors="replace") for start, end in bounds
        ]
        ids = []
        lengths = np.zeros(len(decoded), np.int64)
        for start in range(0, len(decoded), _WORDS_PER_CALL):
            batch = decoded[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            lengths[start : start + len(batch)] = np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            )
        pool_offset, self._used = self._used, self._used + len(ids)
        if self._used > len(self._pool):
            self._pool = np.resize(self._pool, self._used)
        self._pool[pool_offset : self._used] = ids
        return (pool_offset + lengths_to_offsets(lengths)[:-1]) << 32 | lengths
