import json
import os
import struct
import tracemalloc
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hearthline.llm import bpe, frames
from hearthline.llm.bpe_vocabulary import read_vocabulary
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import collect_rows, values

WORDS, BYTES = (
    os.path.join(os.environ["TOKENIZER_DIR"], name)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
)

EDGE_CASE_FRAGMENTS = [
    *(
        "'s",
        "'LL",
        "'",
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        " ",
        " ",
        "\x1c",
        "\x85",
        "​",
        "﻿",
        "\x00",
    ),
    *(
        "é",
        "́",
        "İ",
        "ΑΣ",
        "ẞ",
        "ǅ",
        "Å",
        "한",
        "하",
        "語",
        "😀",
        "١٢",
        "½",
        "123",
        "...",
        "!?",
    ),
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|endof",
        "</w>",
        "aaaa",
        "the",
        "There",
        "ing",
    ),
]


def _merge_in_rank_order(word: str, rules: list[tuple[str, str]]) -> list[str]:
    tokens = list(word)
    while candidates := [
        (rules.index(pair), pos)
        for pos, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in rules
    ]:
        pos = min(candidates)[1]
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    return tokens


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(),
    words=st.sets(st.text("ab", min_size=1, max_size=14), max_size=30),
)
def test_trie_encoding_matches_rank_order_merging_for_random_rules(seed, words):
    rng, tokens, rules = Random(seed), ["a", "b"], []
    for _ in range(25):
        left, right = (min(rng.choices(tokens, k=2), key=len) for _ in range(2))
        if left + right not in tokens:
            tokens.append(left + right)
            rules.append((left, right))
    merges = bpe.MergeRules(
        {
            "vocab": {token: token_id for token_id, token in enumerate(tokens)},
            "merges": rules,
        }
    )
    for word, ids in zip(words, merges.encode_words([word.encode() for word in words])):
        assert [
            tokens[token_id] for token_id in memoryview(ids).cast("I")
        ] == _merge_in_rank_order(word, rules)


@pytest.mark.parametrize("vocabulary", [WORDS, BYTES], ids=["word ends", "bytes"])
def test_encode_and_decode_match_tokenizers_library(spark, monkeypatch, vocabulary):
    monkeypatch.setattr(frames, "PIECE_BYTES", 5_000)
    monkeypatch.setattr(bpe, "MEMO_BYTES", 100_000)
    rng = Random(5)
    reference_tokenizer = Tokenizer.from_file(vocabulary)
    texts = ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=12)) for _ in range(1_500)] + [
        generate_random_text(rng, 200) for _ in range(20)
    ]
    texts += [
        "".join(chr(rng.randrange(0xD800)) for _ in range(40)) for _ in range(200)
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), *make_edge_case_rows()])
    )
    result = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    rows = collect_rows(result.select("text", "ids", "decoded"))
    assert result.columns == docs.columns and len(rows) == len(texts) + len(
        make_edge_case_rows()
    )
    for row in rows:
        assert (
            row["ids"]
            == reference_tokenizer.encode(
                row["text"] or "", add_special_tokens=False
            ).ids
        )
        assert row["decoded"] == reference_tokenizer.decode(
            row["ids"], skip_special_tokens=False
        )
        assert vocabulary == WORDS or row["decoded"] == (row["text"] or "")


def test_packed_ids_are_little_endian_and_decode_to_original_text(spark):
    ids = Tokenizer.from_file(BYTES).encode("Hello, world").ids
    result = bpe.decode(
        bpe.encode(documents(spark, ["Hello, world", None]), BYTES, packed=True), BYTES
    )
    assert values(result, "ids", "decoded") == [
        (b"", ""),
        (struct.pack(f"<{len(ids)}I", *ids), "Hello, world"),
    ]


def test_round_trip_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    reference_tokenizer = Tokenizer.from_file(BYTES)
    result = bpe.round_trip(docs, BYTES)
    assert result.columns == docs.columns and result.count() == len(
        make_edge_case_rows()
    )
    for text, ids, decoded in values(result, "text", "ids", "decoded"):
        assert list(memoryview(ids).cast("I")) == reference_tokenizer.encode(
            text or ""
        ).ids and decoded == (text or "")


def test_peak_memory_is_bounded_for_long_words_with_shared_prefix():
    prefix = "".join(Random(6).choices("acgt", k=100_000))
    encoder = bpe.Encoder(read_vocabulary(WORDS), packed=False)
    text = f"{prefix}ac {prefix}gt"
    tracemalloc.start()
    encoded = encoder(pa.array([text]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 25 * len(text)
    assert encoded.to_pylist() == [
        Tokenizer.from_file(WORDS).encode(text, add_special_tokens=False).ids
    ]


def test_decode_skips_null_and_unknown_ids(spark):
    partial_utf8_id = Tokenizer.from_file(BYTES).token_to_id("Ã")
    encoded = spark.createDataFrame(
        [(None,), ([64, -5, None, 10**6, 65],), ([partial_utf8_id],)], "ids array<int>"
    )
    assert values(bpe.decode(encoded, BYTES), "decoded") == ["", "ab", "�"]


def test_empty_input_returns_no_rows(spark):
    assert bpe.decode(bpe.encode(documents(spark, []), WORDS), WORDS).collect() == []


def test_rejects_vocabulary_with_unsupported_options(spark, tmp_path):
    spec = json.loads(Tokenizer.from_file(WORDS).to_str())
    spec["model"]["dropout"] = 0.1
    (tmp_path / "tokenizer.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="plain byte-level BPE"):
        bpe.encode(documents(spark, []), str(tmp_path / "tokenizer.json"))
