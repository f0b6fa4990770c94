"""Byte-pair encoding and decoding, using a trie of distinct words to reuse work across shared prefixes.

Removing the last token from a BPE encoding gives the encoding of the text before that token. Storing the last token
of each prefix is therefore enough to recover the encodings of all prefixes of a word. Each task inserts uncached words
into a trie and traverses it depth first, deriving each prefix's last token from those of its ancestors. Shared prefixes
are encoded once. Unbranched paths are compressed into single edges, so the trie has at most two nodes per word.
"""

import math
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from hearthline.llm.bpe_vocabulary import (
    BYTE_SYMBOLS,
    WordSplitter,
    split_into_chunks,
    read_vocabulary,
    token_bytes,
)
from hearthline.llm.frames import (
    apply_arrow_udf,
    to_list_array,
    to_struct_array,
    text_or_empty,
    with_struct_fields,
)

# A task's encoding cache is cleared once it exceeds this size.
MEMO_BYTES = 10 << 20

# Offset added to the trie edge key for a word's last byte, whose symbol may carry an end-of-word suffix.
LAST = 256


def _insert(trie: dict, word: bytes, number: int) -> None:
    """Insert a word into the trie. Each node maps an edge's first byte to its label and child node."""
    node, prefix, offset = trie, word[:-1], 0
    while offset < len(prefix):
        first_byte = prefix[offset]
        label, child = node.get(first_byte) or node.setdefault(
            first_byte, (prefix[offset:], {})
        )
        if not prefix.startswith(label, offset):
            common_len = 1
            while (
                offset + common_len < len(prefix)
                and label[common_len] == prefix[offset + common_len]
            ):
                common_len += 1
            label, child = node[first_byte] = label[:common_len], {
                label[common_len]: (label[common_len:], child)
            }
        node, offset = child, offset + len(label)
    node[LAST + word[-1]] = number


class MergeRules:
    """The merge rules of a BPE model, indexed for incremental encoding one byte at a time."""

    def __init__(self, model: dict) -> None:
        vocab = model["vocab"]
        word_end_suffix = model.get("end_of_word_suffix") or ""
        self.symbols = [
            vocab.get(symbol + suffix)
            for suffix in ("", word_end_suffix)
            for symbol in BYTE_SYMBOLS
        ]
        self.lengths = lengths = dict.fromkeys(self.symbols, 1)
        # Maps each token to the tokens on the right spine of its merge tree, each with the rank of the merge consuming it.
        self.endings = {symbol: ((symbol, math.inf),) for symbol in self.symbols}
        # Maps right token -> left token -> (rank, merged token, left token length).
        self.rules: dict[int, dict[int, tuple[int, int, int]]] = {}
        for rank, rule in enumerate(model["merges"]):
            parts = rule.split(" ") if isinstance(rule, str) else rule
            left, right, merged = (vocab[token] for token in (*parts, "".join(parts)))
            if merged in lengths or left not in lengths or right not in lengths:
                raise ValueError(
                    "Each token must come from one merge rule, whose parts come from earlier rules."
                )
            lengths[merged] = lengths[left] + lengths[right]
            self.endings[merged] = (
                *self.endings[right][:-1],
                (right, rank),
                (merged, math.inf),
            )
            self.rules.setdefault(right, {})[left] = rank, merged, lengths[left]

    def _extend(self, path: list[int], token: int) -> int:
        """Return the last token after appending one symbol, given the last token of every shorter prefix in `path`.

        The new token merges with its left neighbor if their rule ranks before the merge that would consume that neighbor.
        """
        start = len(path)
        while start and (candidates := self.rules.get(token)):
            for left, competing_rank in self.endings[path[start - 1]]:
                if left in candidates and candidates[left][0] < competing_rank:
                    _, token, length = candidates[left]
                    start -= length
                    break
            else:
                break
        return token

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode distinct non-empty words into token ids, packed as 32-bit integers."""
        trie: dict = {}
        for word_index, word in enumerate(words):
            _insert(trie, word, word_index)

        extend = self._extend
        symbols = self.symbols
        lengths = self.lengths
        encodings = [b""] * len(words)
        path = []
        stack = [(0, b"", trie)]
        while stack:
            depth, label, node = stack.pop()
            del path[depth:]
            for byte in label:
                path.append(extend(path, symbols[byte]))
            for edge, child in node.items():
                if edge < LAST:
                    stack.append((len(path), *child))
                    continue
                ids = array("I", [extend(path, symbols[edge])])
                end = len(path) + 1
                while end := end - lengths[ids[-1]]:
                    ids.append(path[end - 1])
                ids.reverse()
                encodings[child] = ids.tobytes()
        return encodings


class EncodingCache:
    """A per-task cache of encodings keyed by byte string, cleared once it exceeds MEMO_BYTES."""

    def __init__(self) -> None:
        self.keys = pa.array([], pa.binary())
        self.values = []

    def look_up(
        self, strings: pa.Array, encode_misses: Callable[[list[bytes]], pa.Array]
    ) -> pa.Array:
        """Return the encoding of each string, calling `encode_misses` on the distinct uncached strings."""
        if sum(arr.nbytes for arr in (self.keys, *self.values)) > MEMO_BYTES:
            self.keys, self.values = pa.array([], pa.binary()), []
        n_cached = len(self.keys)
        dict_encoded = pa.concat_arrays([self.keys, strings]).dictionary_encode()
        self.keys = dict_encoded.dictionary
        misses = self.keys[n_cached:].to_numpy(zero_copy_only=False).tolist()
        self.values = [pa.concat_arrays([*self.values, encode_misses(misses)])]
        return self.values[0].take(dict_encoded.indices[n_cached:])


class Encoder:
    """Encodes batches of texts. Each distinct chunk is split once, and each distinct word is encoded once."""

    def __init__(self, spec: dict, packed: bool = True) -> None:
        self.splitter = WordSplitter(spec)
        self.merges = MergeRules(spec["model"])
        self.packed = packed
        self.chunks = EncodingCache()
        self.words = EncodingCache()

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        return pa.array(
            map(self.splitter.special_ids.get, words, self.merges.encode_words(words)),
            pa.binary(),
        )

    def encode_chunks(self, chunks: list[bytes]) -> pa.Array:
        """Return the packed token ids of each chunk produced by `split_into_chunks`."""
        words, counts = self.splitter.split(chunks)
        return pc.binary_join(
            to_list_array(self.words.look_up(words, self._encode_words), counts), b""
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        chunks, counts = split_into_chunks(texts)
        encoded = pc.binary_join(
            to_list_array(self.chunks.look_up(chunks, self.encode_chunks), counts), b""
        )
        return encoded if self.packed else to_list_array(*unpacked(encoded))


def unpacked(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack encodings into a flat array of token ids and the token count of each encoding."""
    return (
        np.frombuffer(b"".join(packed.to_pylist()), np.int32),
        pc.binary_length(packed).to_numpy() // 4,
    )


class _Decoder:
    """Decodes batches of token id lists."""

    def __init__(self, spec: dict) -> None:
        to_bytes, self.separator = (
            (token_bytes, b"") if spec["decoder"] else (str.encode, b" ")
        )
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in spec["model"]["vocab"].items()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        self.known = np.array(list(id_to_bytes))
        self.pieces = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.binary(),
        )

    def __call__(self, encoded: pa.Array) -> pa.Array:
        if pa.types.is_list(encoded.type):
            ids = encoded.flatten().fill_null(-1).to_numpy()
            counts = encoded.value_lengths().to_numpy()
        else:
            rows = [
                np.frombuffer(packed, np.int32, len(packed) // 4)
                for packed in encoded.to_pylist()
            ]
            ids = np.concatenate(rows)
            counts = np.array([len(row) for row in rows])
        is_known = np.isin(ids, self.known, kind="table")
        n_skipped = np.bincount(
            np.searchsorted(np.cumsum(counts), np.flatnonzero(~is_known), "right"),
            minlength=len(counts),
        )
        joined = pc.binary_join(
            to_list_array(self.pieces.take(ids[is_known]), counts - n_skipped),
            self.separator,
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def encode(docs: DataFrame, vocabulary_path: str, packed: bool = False) -> DataFrame:
    """Add `ids`, the token ids of the full text, as an array or, if `packed`, as little-endian 32-bit integers.

    `vocabulary_path` points to a tokenizer.json file, which is read only on the driver. Special tokens in the text
    are recognized but never added, and no truncation or padding is applied. Null and empty texts have no ids.
    Time and memory are linear in the input length, even for a single very long word: about 25 bytes per input byte,
    or about 100 if it contains non-Latin-1 characters. No shuffle is required.
    """
    encoder = Encoder(read_vocabulary(vocabulary_path), packed)
    ids = apply_arrow_udf(
        encoder, text_or_empty(), "binary" if packed else "array<int>", appetite=2
    )
    return with_struct_fields(docs, F.struct(ids.alias("ids")))


def decode(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add `decoded`, the text decoded from the `ids` column, which may be an array or packed binary.

    A vocabulary with a byte-level decoder restores the original text. Without a decoder, tokens are joined with
    spaces. Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    packed = isinstance(encoded.select("ids").schema[0].dataType, BinaryType)
    ids = F.coalesce("ids", F.lit(b"") if packed else F.array())
    decoded = apply_arrow_udf(_Decoder(read_vocabulary(vocabulary_path)), ids, "string")
    return with_struct_fields(encoded, F.struct(decoded.alias("decoded")))


def round_trip(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add packed `ids` and their `decoded` text, like `encode` then `decode`, but using one Python worker per task."""
    spec = read_vocabulary(vocabulary_path)
    encoder, decoder = Encoder(spec), _Decoder(spec)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        return to_struct_array(ids=ids, decoded=decoder(ids))

    return_type = "struct<ids binary, decoded string>"
    return with_struct_fields(
        docs,
        apply_arrow_udf(encode_and_decode, text_or_empty(), return_type, appetite=2),
    )
