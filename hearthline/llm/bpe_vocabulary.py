"""Byte-level BPE vocabularies in the tokenizer.json format, and how they cut a text into words."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

# Bytes that map to their own code point in a vocabulary. The rest map to U+0100, U+0101 and so on.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Pre-tokenization pattern for vocabularies that do not define one.
DEFAULT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Possible leading bytes of a UTF-8 whitespace character.
SPACE_LEADS = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]

_CODE_POINT_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), start=0x100)
)
_BYTE_TO_CODE_POINT = {byte: code for code, byte in _CODE_POINT_TO_BYTE.items()}
BYTE_SYMBOLS = [chr(_BYTE_TO_CODE_POINT.get(byte, byte)) for byte in range(256)]

# This byte never occurs in UTF-8, so it distinguishes a special token from a word with the same spelling.
_SPECIAL_TOKEN_MARKER = b"\xff"

_PROBE_TEXT = "".join(
    f"It's {char}a{char}{char}B'LL 12{char} {char} " for char in map(chr, range(256))
)


def token_bytes(token: str) -> bytes:
    """Decode a token's byte-level symbols to raw bytes."""
    return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


def read_vocabulary(path: str) -> dict:
    """The content of a tokenizer.json file. It is refused if it asks for anything but plain byte-level BPE."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    unsupported = [
        spec["model"].get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in spec["added_tokens"]:
        unsupported += [
            " " in token["content"],
            token["single_word"],
            token["lstrip"],
            token["rstrip"],
            token["normalized"],
        ]
    is_byte_level = "ByteLevel" in json.dumps(spec["pre_tokenizer"])
    decoder = (spec["decoder"] or {}).get("type")
    if (
        spec["model"]["type"] != "BPE"
        or any(unsupported)
        or not is_byte_level
        or decoder not in (None, "ByteLevel")
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary.")
    return spec


def split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each single space not followed by whitespace. Return the chunks and their count per text.

    No word spans such a boundary, so chunks can be encoded independently, and most of them are duplicates.
    """
    encoded = texts.cast(pa.binary()).to_pylist()
    data = np.frombuffer(b"".join(encoded) + b" ", np.uint8)
    text_offsets = np.cumsum([0, *map(len, encoded)])
    is_space = data == ord(" ")
    is_start = (
        is_space
        & ~np.roll(is_space, 1)
        & ~np.isin(np.arange(256), SPACE_LEADS)[np.roll(data, -1)]
    )
    is_start[text_offsets - 1] = False
    is_start[text_offsets] = True
    offsets = np.flatnonzero(is_start).astype(np.int32)
    chunks = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return chunks, np.diff(np.searchsorted(offsets, text_offsets))


class WordSplitter:
    """Normalizes chunks and splits them into words and special tokens.

    Outside Latin-1 the result depends on the Unicode version, so those chunks fall back to the tokenizers library,
    which applies the vocabulary's rules with its own Unicode tables.
    """

    def __init__(self, spec: dict) -> None:
        empty_vocab_spec = spec | {
            "model": spec["model"] | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(empty_vocab_spec))
        self.normalizer = tokenizer.normalizer
        self.pre_tokenizer = tokenizer.pre_tokenizer
        self.lower_case = "Lowercase" in json.dumps(spec["normalizer"])
        steps = spec["pre_tokenizer"].get("pretokenizers", [{}])
        self.pattern = regex.compile(
            steps[0].get("pattern", {}).get("Regex", DEFAULT_PATTERN)
        )

        specials = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.special_ids = {
            _SPECIAL_TOKEN_MARKER + text.encode(): token_id.to_bytes(4, "little")
            for text, token_id in specials.items()
        }
        self.special_pattern = (
            regex.compile(r"(\L<names>)", names=specials)
            if specials
            else regex.compile("(?!)")
        )
        self.unusual = regex.compile(
            rf"[^\x00-\xff]|[\xff{regex.escape(''.join(text[0] for text in specials))}]"
        )

        words, _ = self.split(split_into_chunks(pa.array([_PROBE_TEXT]))[0].to_pylist())
        if words.to_pylist() != self._by_library(_PROBE_TEXT):
            raise ValueError(
                "The vocabulary splits text in a way that is not supported."
            )

    def _by_library(self, text: str) -> list[bytes]:
        words = []
        for i, part in enumerate(self.special_pattern.split(text)):
            if i % 2:
                words.append(_SPECIAL_TOKEN_MARKER + part.encode())
            else:
                normalized = (
                    self.normalizer.normalize_str(part) if self.normalizer else part
                )
                words += [
                    token_bytes(word)
                    for word, _ in self.pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return words

    def split(self, chunks: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Split chunks into words. Return the UTF-8 encoded words and the word count per chunk."""
        words, offsets = [], [0]
        for text in map(bytes.decode, chunks):
            if self.unusual.search(text):
                words += self._by_library(text)
            else:
                words += self.pattern.findall(text.lower() if self.lower_case else text)
            offsets.append(len(words))
        return pa.array(words, pa.binary()), np.diff(offsets)
