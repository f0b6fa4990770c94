"""Vectorized word tokenization and shingle hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Characters trimmed from both ends of a word: ASCII punctuation, plus typographic quotes, dashes and similar marks.
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~‘’‚“”„«»‹›–—…¡¿·•"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def sliding_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` uint64 values. The result is indexed by window start position."""
    hashes = np.full(max(len(values) - width + 1, 0), width, np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += values[offset : offset + len(hashes)]
    return mix64(hashes)


def valid_window_starts(text_indices: np.ndarray, width: int) -> np.ndarray:
    """Return the start positions of `width`-item windows that lie within one text. `text_indices` must be ascending."""
    end_text_indices = text_indices[width - 1 :]
    return np.flatnonzero(text_indices[: len(end_text_indices)] == end_text_indices)


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing punctuation."""
    return pc.utf8_trim(pc.utf8_lower(words), PUNCTUATION)


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in order. String operations run once per entry in `spellings`."""

    spellings: pa.Array
    codes: np.ndarray  # Each word's index into the vocabulary, `spellings`.
    owners: np.ndarray  # Index of the text that each word belongs to.
    text_count: int

    def respelled(self, vocab: pa.Array) -> "Words":
        """Return a copy with the vocabulary replaced, dropping words that map to an empty string."""
        is_nonempty = (pc.binary_length(vocab).to_numpy() > 0)[self.codes]
        return self._replace(
            spellings=vocab,
            codes=self.codes[is_nonempty],
            owners=self.owners[is_nonempty],
        )

    def hashes(self) -> np.ndarray:
        """Return a hash of each word."""
        return string_hashes(self.spellings)[self.codes]

    def totals(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum the values of the words in each text, given one value per vocabulary entry."""
        return np.bincount(
            self.owners, vocab_values[self.codes], self.text_count
        ).astype(float)


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    words = Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        pc.list_parent_indices(tokens).to_numpy(),
        len(texts),
    )
    return words.respelled(words.spellings)
