"""Align the tokens of two tokenizers, for cross-tokenizer distillation or vocabulary transfer.

Tokenizer A is a byte-level BPE, and tokenizer B a SentencePiece model. Two tokens are *linked* if their byte ranges
overlap. The connected components are *groups*, each ending at a token boundary shared by both sides. Groups are found
by pointer jumping: every token points to its rightmost overlapping token, and doubling those pointers resolves each
token to the terminal token of its group in a logarithmic number of vectorized steps.

Texts are tokenized once and never shuffled. Counting and scoring links requires only the stored ids.
"""

import re
from collections.abc import Iterator
from itertools import accumulate, chain, compress
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from hearthline.llm.bpe import Encoder, EncodingCache, unpacked
from hearthline.llm.bpe_vocabulary import (
    DEFAULT_PATTERN,
    split_into_chunks,
    read_vocabulary,
    token_bytes,
)
from hearthline.llm.frames import (
    apply_arrow_udf,
    to_list_array,
    pieces,
    segment_sums,
    to_struct_array,
    text_or_empty,
    unused_name,
    with_struct_fields,
)
from hearthline.operators.joins import salted_join
from hearthline.sources.scratch import materialize

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Maximum number of distinct id pairs to broadcast, at 17 bytes each. Less frequent pairs are joined instead.
MAX_SHARED_PAIRS = 4_000_000

_PLAIN_CHUNK = re.compile(rb"[\x00-\xc3]{1,256}")
_SIDES = ("ids_a", "ids_b")
_SUPPORT = ("n_best", "count_sum")


class TokenBatch(NamedTuple):
    """One tokenizer's output for a batch of texts, concatenated into flat arrays."""

    ids: np.ndarray
    counts: np.ndarray  # Number of tokens in each text.
    widths: np.ndarray  # Byte length of each token.

    def farthest_overlaps(self, other: Self) -> np.ndarray:
        """For each token, return the index of the token in `other` that contains its last byte."""
        return np.repeat(np.arange(len(other.ids), dtype=np.int32), other.widths)[
            np.cumsum(self.widths) - 1
        ]


def assign_alignment_groups(
    a: TokenBatch, b: TokenBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the group id of each token in `a` and `b`, numbered from 0 across the batch."""
    to_b = a.farthest_overlaps(b)
    to_a = b.farthest_overlaps(a)
    indices = np.arange(len(to_b), dtype=np.int32)
    # Tokens that end at the same byte point to each other. Make A's token the terminal by pointing it to itself.
    is_terminal = to_a[to_b] == indices
    successors = np.concatenate(
        [np.where(is_terminal, indices, to_b + len(indices)), to_a]
    )
    while not np.array_equal(doubled := successors[successors], successors):
        successors = doubled
    group_ids = (np.cumsum(is_terminal, dtype=np.int32) - 1)[successors]
    return group_ids[: len(indices)], group_ids[len(indices) :]


def _iter_links(
    a: TokenBatch, b: TokenBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all links in two parts, each as packed id pairs (A's id in the high 32 bits) and link counts per text.

    An overlap ends where one of its two tokens ends, so every link corresponds to the pointer of one of its tokens.
    """
    to_b = a.farthest_overlaps(b)
    to_a = b.farthest_overlaps(a)
    high_bits = a.ids.astype(np.int64) << 32
    yield high_bits | b.ids[to_b], a.counts
    is_b_only_boundary = to_b[to_a] != np.arange(len(to_a))
    yield high_bits[to_a[is_b_only_boundary]] | b.ids[is_b_only_boundary], segment_sums(
        is_b_only_boundary, b.counts
    )


class TokenizerPair(NamedTuple):
    """The two tokenizers and their id-to-bytes lookup tables."""

    spec_a: dict
    model_b: bytes
    spellings: tuple[pa.Array, pa.Array]

    @classmethod
    def from_files(cls, bpe_path: str, sentencepiece_path: str) -> Self:
        """Load a tokenizer.json file and a SentencePiece model, which only the submitting machine reads."""
        spec = read_vocabulary(bpe_path) | {"added_tokens": []}
        model = Path(sentencepiece_path).read_bytes()
        id_to_token = {
            token_id: token for token, token_id in spec["model"]["vocab"].items()
        }
        processor = SentencePieceProcessor(model_proto=model)

        def get_piece_bytes(token_id: int) -> bytes:
            piece = processor.id_to_piece(token_id)
            return (
                bytes.fromhex(piece[3:5])
                if processor.is_byte(token_id)
                else piece.replace(SPACE_MARK, " ").encode()
            )

        bytes_a = [
            token_bytes(id_to_token.get(token_id, ""))
            for token_id in range(max(id_to_token) + 1)
        ]
        bytes_b = [
            get_piece_bytes(token_id) for token_id in range(processor.get_piece_size())
        ]
        merged_ids = [
            spec["model"]["vocab"]["".join(rule).replace(" ", "")]
            for rule in spec["model"]["merges"]
        ]
        if (
            spec["normalizer"]
            or spec["pre_tokenizer"]["type"] != "ByteLevel"
            or merged_ids != sorted(merged_ids)
        ):
            raise ValueError(
                f"{bpe_path} must keep texts as they are, and number its tokens in the order of merging."
            )
        if any(re.search(rb"[^ ] ", piece) for piece in bytes_b):
            raise ValueError(
                f"{sentencepiece_path} has pieces that span words, which is not supported."
            )
        return cls(
            spec,
            model,
            (pa.array(bytes_a, pa.binary()), pa.array(bytes_b, pa.binary())),
        )

    def widths(self) -> list[np.ndarray]:
        """Return each tokenizer's token byte lengths, indexed by token id."""
        return [
            pc.binary_length(vocab_bytes).to_numpy() for vocab_bytes in self.spellings
        ]


def _unpack_token_batches(
    rows: pa.StructArray, widths: list[np.ndarray]
) -> list[TokenBatch]:
    sides = (unpacked(rows.field(name).fill_null(b"")) for name in _SIDES)
    return [
        TokenBatch(ids, counts, vocab_widths[ids])
        for (ids, counts), vocab_widths in zip(sides, widths)
    ]


def _pack_token_ids(encodings: list[list[int]]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, encodings)], dtype=np.int32) * 4
    ids = np.fromiter(chain.from_iterable(encodings), np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(encodings), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )


class _BatchTokenizer:
    """Encodes batches of texts with both tokenizers, caching the result for each distinct chunk."""

    def __init__(self, tokenizers: TokenizerPair) -> None:
        ranks = {
            token: token_id
            for token_id, token in enumerate(tokenizers.spellings[0].to_pylist())
        }
        self.plain_a = Encoding(
            "a", pat_str=DEFAULT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.any_a = Encoder(tokenizers.spec_a)
        self.b = SentencePieceProcessor(model_proto=tokenizers.model_b)
        self.spellings = tokenizers.spellings
        self.memo = EncodingCache()

    def _by_a(self, chunks: list[bytes]) -> pa.Array:
        """Encode chunks with tokenizer A.

        tiktoken is fastest but has its own Unicode tables and limits, so it is used only for short Latin-1 chunks.
        """
        is_plain = np.fromiter(map(bool, map(_PLAIN_CHUNK.fullmatch, chunks)), bool)
        fast_path_ids = _pack_token_ids(
            [
                self.plain_a.encode_ordinary(chunk.decode())
                for chunk in compress(chunks, is_plain)
            ]
        )
        all_ids = pa.concat_arrays(
            [fast_path_ids, self.any_a.encode_chunks(list(compress(chunks, ~is_plain)))]
        )
        return all_ids.take(np.argsort(np.argsort(~is_plain, kind="stable")))

    def _encode_chunks(self, chunks: list[bytes]) -> pa.Array:
        # Every chunk starts with a space. Strip it, since tokenizer B adds its own.
        ids_b = (
            self.b.encode([chunk[1:].decode() for chunk in chunks], num_threads=1)
            if chunks
            else []
        )
        sides = self._by_a(chunks), _pack_token_ids(ids_b)
        is_lossy = np.zeros(len(chunks), bool)
        original = pa.array(chunks, pa.binary())
        for (ids, counts), vocab_bytes in zip(map(unpacked, sides), self.spellings):
            decoded = pc.binary_join(to_list_array(vocab_bytes.take(ids), counts), b"")
            is_lossy |= pc.not_equal(decoded, original).to_numpy(zero_copy_only=False)
        return to_struct_array(**dict(zip(_SIDES, sides)), altered=is_lossy)

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        chunks, counts = split_into_chunks(prefixed)
        encoded = self.memo.look_up(chunks, self._encode_chunks)
        is_lossless = (
            segment_sums(
                encoded.field("altered").to_numpy(zero_copy_only=False), counts
            )
            == 0
        )
        joined = (
            pc.binary_join(to_list_array(encoded.field(name), counts), b"")
            for name in _SIDES
        )
        return to_struct_array(
            **{
                name: pc.if_else(is_lossless, ids, b"")
                for name, ids in zip(_SIDES, joined)
            }
        )


def _serialize_groups(
    a: TokenBatch,
    b: TokenBatch,
    groups: tuple[np.ndarray, np.ndarray],
    id_strings: pa.Array,
) -> pa.Array:
    """Serialize each text's groups as `a1,a2|b1;a3|b2`. `id_strings` holds every id suffixed with `,`, `|` and `;` in turn."""
    ends_a, ends_b = (
        np.flatnonzero(np.diff(group_ids, append=-1)) + 1 for group_ids in groups
    )
    indices_a = 3 * a.ids
    indices_b = 3 * b.ids
    indices = np.empty(len(a.ids) + len(b.ids), np.int32)
    indices_a[ends_a - 1] += 1
    indices_b[ends_b - 1] += 2
    indices[np.arange(len(a.ids)) + np.append(0, ends_b)[groups[0]]] = indices_a
    indices[np.arange(len(b.ids)) + ends_a[groups[1]]] = indices_b
    return pc.ascii_rtrim(
        pc.binary_join(
            to_list_array(id_strings.take(indices), a.counts + b.counts), ""
        ),
        ";",
    )


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Add token ids and alignment groups for each full text, prefixed with a space. Special tokens are treated as text.

    `ids_a` and `ids_b` are packed as little-endian 32-bit integers, and `groups` lists them in decimal, as in
    `a1,a2|b1;a3|b2,b3`. `n_a`, `n_b`, `n_groups` and `n_links` hold the token, group and link counts. Texts that are
    null, empty or fail to round-trip through either tokenizer have no tokens. Rows are aligned independently, without
    a shuffle, using time and memory linear in the text length.
    """
    tokenize = _BatchTokenizer(tokenizers)
    widths = tokenizers.widths()
    id_strings = pa.array(
        [
            f"{token_id}{delimiter}"
            for token_id in range(max(map(len, widths)))
            for delimiter in ",|;"
        ]
    )

    def align_batch(texts: pa.Array) -> pa.Array:
        encoded = tokenize(texts)
        a, b = _unpack_token_batches(encoded, widths)
        groups = assign_alignment_groups(a, b)
        n_a = a.counts.astype(np.int64)
        n_b = b.counts.astype(np.int64)
        n_groups = segment_sums(np.diff(groups[0], prepend=-1), a.counts)
        # The links of a group form a tree, so a group of n tokens has n - 1 links.
        counts = {
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": n_groups,
            "n_links": n_a + n_b - n_groups,
        }
        return to_struct_array(
            **dict(zip(_SIDES, encoded.flatten())),
            groups=_serialize_groups(a, b, groups, id_strings),
            **counts,
        )

    return_type = "struct<ids_a binary, ids_b binary, groups string, n_a long, n_b long, n_groups long, n_links long>"
    return with_struct_fields(
        docs, apply_arrow_udf(align_batch, text_or_empty(), return_type, appetite=4)
    )


def count_links(aligned: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Count links per id pair across all rows, including duplicate rows, and return (id_a, id_b, count, best).

    `best` flags the pairs with the highest count for their `id_b`, including ties. These map B's ids to A's.
    """
    widths = tokenizers.widths()

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch_slice
            for batch in batches
            for batch_slice in pieces(batch.to_struct_array())
        ):
            pairs = np.concatenate(
                [
                    link_pairs
                    for link_pairs, _ in _iter_links(
                        *_unpack_token_batches(rows, widths)
                    )
                ]
            )
            yield pa.record_batch(pc.value_counts(pairs).flatten(), ["pair", "count"])

    totals = (
        aligned.select(*_SIDES)
        .mapInArrow(count_pairs, "pair long, count long")
        .groupBy("pair")
        .sum("count")
    )
    pair_counts = totals.selectExpr(
        "int(pair >> 32) AS id_a",
        "int(pair & 4294967295) AS id_b",
        "`sum(count)` AS count",
    )
    # Each window partition has at most one row per id in A's vocabulary.
    return pair_counts.withColumn(
        "best", F.col("count") == F.max("count").over(Window.partitionBy("id_b"))
    )


def _compute_min_shared_count(counts: DataFrame, max_shared_pairs: int) -> int:
    """Return the smallest power-of-two count threshold met by at most `max_shared_pairs` pairs, or 0 if all pairs fit.

    Collects up to 63 rows to the driver.
    """
    histogram = sorted(
        counts.groupBy(F.length(F.bin("count_sum"))).count().collect(), reverse=True
    )
    cumulative_pairs = accumulate(n_pairs for _, n_pairs in histogram)
    return next(
        (
            2**bits
            for (bits, _), n_pairs in zip(histogram, cumulative_pairs)
            if n_pairs > max_shared_pairs
        ),
        0,
    )


def _add_shared_pair_support(
    aligned: DataFrame, counts: DataFrame, widths: list[np.ndarray], unmatched_col: str
) -> DataFrame:
    """Add link support by broadcasting a bounded `counts` table, and list pairs missing from it in `unmatched_col`."""
    columns = [column.to_numpy() for column in counts.toArrow().sort_by("pair").columns]
    with_sentinel = [
        np.append(columns[0], -1),
        *(np.append(column, column.dtype.type(0)) for column in columns[1:]),
    ]
    broadcast_counts = aligned.sparkSession.sparkContext.broadcast(with_sentinel)

    def compute_support(rows: pa.StructArray) -> pa.Array:
        known_pairs, *metrics = broadcast_counts.value
        sums = np.zeros((len(metrics), len(rows)), np.int64)
        misses = []
        for pairs, lengths in _iter_links(*_unpack_token_batches(rows, widths)):
            encoded = pc.dictionary_encode(pairs)
            distinct_pairs, codes = (
                encoded.dictionary.to_numpy(),
                encoded.indices.to_numpy(),
            )
            indices = np.searchsorted(known_pairs[:-1], distinct_pairs)
            is_matched = known_pairs[indices] == distinct_pairs
            sums += [
                segment_sums((metric[indices] * is_matched)[codes], lengths)
                for metric in metrics
            ]
            miss_indices = np.flatnonzero(~is_matched[codes])
            misses.append(
                (
                    pairs[miss_indices],
                    np.searchsorted(np.cumsum(lengths), miss_indices, side="right"),
                )
            )
        unmatched_pairs, row_indices = map(np.concatenate, zip(*misses))
        by_row = to_list_array(
            unmatched_pairs[row_indices.argsort(kind="stable")],
            np.bincount(row_indices, minlength=len(rows)),
        )
        return to_struct_array(**dict(zip(_SUPPORT, sums)), **{unmatched_col: by_row})

    return_type = f"struct<n_best long, count_sum long, {unmatched_col} array<long>>"
    return with_struct_fields(
        aligned, apply_arrow_udf(compute_support, F.struct(*_SIDES), return_type)
    )


def _add_rare_pair_support(
    partial_support: DataFrame, counts: DataFrame, unmatched_col: str
) -> DataFrame:
    """Add the support of the pairs in `unmatched_col`, then drop that column. Only rows with such pairs are shuffled."""
    row = F.struct("*").dropFields(unmatched_col).alias("row")
    with_row_id = partial_support.select(
        F.monotonically_increasing_id().alias("number"),
        F.col(unmatched_col).alias("pairs"),
        row,
    )
    rows = materialize(with_row_id, "aligned", compact=True)
    has_rare_pairs = F.size("pairs") > 0
    links = rows.select("number", F.explode("pairs").alias("pair"))
    matched = salted_join(links, counts, ["pair"], "number", "inner", keys_like=links)
    sums = matched.groupBy("number").agg(
        *(F.sum(F.col(name).cast("long")).alias(name) for name in _SUPPORT)
    )
    updated_row = F.col("row")
    for name in _SUPPORT:
        updated_row = updated_row.withField(
            name, F.col("row")[name] + F.zeroifnull(name)
        )
    updated = (
        rows.filter(has_rare_pairs)
        .join(sums, "number", "left")
        .select(updated_row.alias("row"))
    )
    return rows.filter(~has_rare_pairs).select("row").union(updated).select("row.*")


def with_link_support(
    aligned: DataFrame,
    counts: DataFrame,
    tokenizers: TokenizerPair,
    max_shared_pairs: int = MAX_SHARED_PAIRS,
) -> DataFrame:
    """Add per-row support from `count_links`: `n_best` counts links with a best pair, and `count_sum` sums their pair counts over all links.

    Pairs missing from `counts` contribute 0, and rows without tokens get zeros. `max_shared_pairs` affects only
    performance: up to that many of the most frequent pairs are broadcast and looked up during the scan. These cover
    most links, and only the remaining links are joined.
    """
    packed_counts = counts.selectExpr(
        "bigint(id_a) << 32 | id_b AS pair", "best AS n_best", "count AS count_sum"
    )
    link_counts = materialize(packed_counts, "link-counts")
    unmatched_col = unused_name(aligned, "other_pairs")
    min_count = _compute_min_shared_count(link_counts, max_shared_pairs)
    is_frequent = F.col("count_sum") >= min_count
    scored = _add_shared_pair_support(
        aligned, link_counts.filter(is_frequent), tokenizers.widths(), unmatched_col
    )
    return (
        _add_rare_pair_support(scored, link_counts.filter(~is_frequent), unmatched_col)
        if min_count
        else scored.drop(unmatched_col)
    )
