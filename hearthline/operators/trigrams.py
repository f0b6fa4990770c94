"""A trigram inverted index that narrows a substring search to a few candidate rows.

A posting is (gram, word, bits): a bitmap over 64 consecutive row numbers marking the rows that contain a trigram. Texts
are normalized to lowercase ASCII, so one index serves both case-sensitive and case-insensitive searches. Lookups have
no false negatives but may have false positives, so candidates must still be verified. Several postings may share a
trigram and word index, in which case their bitmaps are ORed together.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.functions.bitmaps import members, word_index
from hearthline.functions.text import any_of

GRAM = 3

# Maximum number of evenly spaced trigrams looked up per term. More would barely reduce the candidate set.
GRAMS_PER_TERM = 12

# Characters that match an ASCII letter case-insensitively, and the lowercase letters they map to.
CAPITALS = ascii_uppercase + "İıſ\N{KELVIN SIGN}"
LETTERS = ascii_lowercase + "iisk"

# Approximate number of characters a task indexes per chunk, and the number of buffered postings that triggers a flush.
PIECE_CHARACTERS = 2**20
RUN_POSTINGS = 2**21

_FOLDING = str.maketrans(CAPITALS, LETTERS)
_BATCH_POSTINGS = 2**16

# A row's bit position within its bitmap word, and a segment of its normalized text.
_TextSegment = tuple[int, bytes]


def _to_lowercase_ascii(text: str) -> bytes:
    """Normalize text to lowercase ASCII, replacing any other character with a question mark."""
    return text.translate(_FOLDING).encode("ascii", "replace")


def _chunk_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, list[_TextSegment]]]:
    """Group adjacent texts that share a bitmap word into chunks of bounded size. Long texts are split with overlap."""
    chunk, chunk_word, chunk_size = [], None, 0
    for batch in batches:
        for word, bit_position, text in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            # Pad so that a trigram starts at every position, which lets shorter terms match as trigram prefixes.
            padded = _to_lowercase_ascii(text.decode(errors="replace")) + b"?" * GRAM
            for start in range(0, len(padded) - GRAM + 1, PIECE_CHARACTERS):
                if chunk and (word != chunk_word or chunk_size >= PIECE_CHARACTERS):
                    yield chunk_word, chunk
                    chunk, chunk_size = [], 0
                segment = padded[start : start + PIECE_CHARACTERS + GRAM - 1]
                chunk.append((bit_position, segment))
                chunk_word = word
                chunk_size = chunk_size + len(segment)
    if chunk:
        yield chunk_word, chunk


def _build_trigram_bitmaps(chunk: list[_TextSegment]) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's distinct trigrams, encoded as integers, and a bitmap of the rows containing each."""
    bit_positions, texts = zip(*chunk)
    lengths = [*map(len, texts)]
    char_codes = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint32)
    keys = np.repeat(np.array(bit_positions, np.uint32), lengths)
    for offset in range(GRAM):
        keys[: len(keys) - offset] |= char_codes[offset:] << 8 * (GRAM - offset)
    cross_boundary_indices = np.cumsum(lengths)[:, None] - np.arange(1, GRAM)
    keys = np.sort(np.delete(keys, cross_boundary_indices.ravel()))
    grams = keys >> 8
    group_starts = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
    return grams[group_starts], np.bitwise_or.reduceat(
        np.int64(1) << (keys & 0xFF), group_starts
    )


def _build_sorted_run(parts: list[tuple[np.ndarray, ...]]) -> list[pa.RecordBatch]:
    grams, words, bits = map(np.concatenate, zip(*parts))
    order = np.argsort(grams, kind="stable")
    gram_bytes = (
        grams[order].astype(">u4").view(np.uint8).reshape(-1, 4)[:, -GRAM:].tobytes()
    )
    offsets = np.arange(0, len(gram_bytes) + 1, GRAM, dtype=np.int32)
    gram_strings = pa.StringArray.from_buffers(
        len(order), pa.py_buffer(offsets), pa.py_buffer(gram_bytes)
    )
    return pa.table(
        {"gram": gram_strings, "word": words[order], "bits": bits[order]}
    ).to_batches(_BATCH_POSTINGS)


def _generate_posting_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parts, num_buffered = [], 0
    for word, chunk in _chunk_texts(batches):
        grams, bits = _build_trigram_bitmaps(chunk)
        parts.append((grams, np.full(len(grams), word, np.int64), bits))
        num_buffered += len(grams)
        if num_buffered >= RUN_POSTINGS:
            yield from _build_sorted_run(parts)
            parts, num_buffered = [], 0
    if parts:
        yield from _build_sorted_run(parts)


def build_trigram_postings(df: DataFrame, text: str, number: str) -> DataFrame:
    """Build the postings for a text column. The unique integers in `number` should be consecutive within each task.

    No shuffle is needed. Each task emits its postings in runs sorted by trigram and buffers one run at a time.
    """
    bit_position = F.col(number).bitwiseAND(63).alias("place")
    text_bytes = F.col(text).cast("binary").alias("text")
    texts_df = df.dropna(subset=[text, number]).select(
        word_index(F.col(number)).alias("word"), bit_position, text_bytes
    )
    return texts_df.mapInArrow(
        _generate_posting_runs, "gram string, word long, bits long"
    )


def _build_trigram_predicates(term: str) -> list[Column]:
    """Build predicates on `gram`. A text containing the term has at least one trigram satisfying each predicate."""
    normalized = _to_lowercase_ascii(term).decode()
    if len(normalized) < GRAM:
        return [F.col("gram").startswith(normalized)]
    grams = list(
        dict.fromkeys(
            normalized[start : start + GRAM]
            for start in range(len(normalized) - GRAM + 1)
        )
    )
    return [
        F.col("gram") == gram
        for gram in grams[:: (len(grams) - 1) // GRAMS_PER_TERM + 1]
    ]


def find_candidate_rows(
    postings_df: DataFrame, terms: Iterable[str], number: str
) -> DataFrame:
    """Return the numbers of the rows that may contain any term, reading only the postings for the terms' trigrams."""

    def intersect_postings(predicates: list[Column]) -> Column:
        bitmaps = (
            F.zeroifnull(F.bit_or(F.when(predicate, F.col("bits"))))
            for predicate in predicates
        )
        return reduce(lambda acc, bitmap: acc.bitwiseAND(bitmap), bitmaps)

    term_predicates = [*map(_build_trigram_predicates, terms)]
    bits = reduce(
        lambda acc, bitmap: acc.bitwiseOR(bitmap),
        map(intersect_postings, term_predicates),
        F.lit(0).cast("long"),
    )
    matched_df = postings_df.filter(any_of(map(any_of, term_predicates)))
    bitmaps_df = matched_df.groupBy("word").agg(bits.alias("bits")).filter("bits != 0")
    return bitmaps_df.select(
        F.explode(members(F.col("word"), F.col("bits"))).alias(number)
    )
