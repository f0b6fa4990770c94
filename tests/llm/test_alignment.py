from collections import Counter
from hashlib import sha256
from itertools import accumulate
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hearthline.llm import alignment, queries
from hearthline.llm.alignment import (
    TokenBatch,
    align_tokens,
    count_links,
    assign_alignment_groups,
    with_link_support,
)
from hearthline.sources.scratch import materialize
from tests.llm.corpora import (
    Row,
    documents,
    make_edge_case_rows,
    generate_random_text,
    sort_null_safe,
    with_conflicting_columns,
)
from tests.support import data_folder, stored_rows, values

COUNT_COLUMNS = "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"

EDGE_CASE_FRAGMENTS = [
    *(
        "'s",
        "'ll",
        " ",
        " ",
        "  ",
        " " * 17,
        "\n",
        "\t",
        "\r\n",
        ");\r",
        "\xa0",
        "\x1c",
        "\x85",
        "\x00",
    ),
    *("\N{LINE SEPARATOR}", "\N{IDEOGRAPHIC SPACE}"),
    *(
        "é",
        "é",
        "ﬁ",
        "한",
        "語",
        "😀",
        "١٢",
        "123",
        "...",
        "“",
        "the",
        "There",
        "ing",
        "<|endoftext|>",
        "<s>",
        "<0x41>",
    ),
]


@pytest.fixture(scope="module")
def pair():
    return queries.tokenizer_pair()


def _reference_alignment(rows: list[Row]) -> list[tuple]:
    """Compute each row's expected counts and groups by aligning the libraries' full-text encodings byte by byte."""
    tokenizer_a = Tokenizer.from_file(queries.tokenizer_path("byte_bpe_50k.json"))
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(
        model_file=queries.tokenizer_path("piece_bpe_32k.model")
    )

    def get_piece_bytes(token_id: int) -> bytes:
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    aligned = []
    for _, text in rows:
        ids_a, ids_b = (
            (
                tokenizer_a.encode(" " + text, add_special_tokens=False).ids,
                tokenizer_b.encode(text),
            )
            if text
            else ([], [])
        )
        if b"".join(map(get_piece_bytes, ids_b)) != f" {text}".encode():
            ids_a, ids_b = [], []
        byte_to_token_a = [
            i
            for i, token_id in enumerate(ids_a)
            for _ in tokenizer_a.id_to_token(token_id)
        ]
        byte_to_token_b = [
            i for i, token_id in enumerate(ids_b) for _ in get_piece_bytes(token_id)
        ]
        links, groups = (
            list(dict.fromkeys(zip(byte_to_token_a, byte_to_token_b, strict=True))),
            [],
        )
        for left, right in links:
            if not groups or (left not in groups[-1][0] and right not in groups[-1][1]):
                groups.append(({}, {}))
            groups[-1][0][left], groups[-1][1][right] = str(ids_a[left]), str(
                ids_b[right]
            )
        serialized_groups = ";".join(
            "|".join(",".join(side.values()) for side in group) for group in groups
        )
        aligned.append(
            (
                len(ids_a),
                len(ids_b),
                len(groups),
                [(ids_a[left], ids_b[right]) for left, right in links],
                serialized_groups,
            )
        )

    link_counts = Counter(link for *_, links, _ in aligned for link in links)
    max_counts = Counter()
    for (_, right), count in link_counts.items():
        max_counts[right] = max(max_counts[right], count)
    results = []
    for (doc_id, _), (*sizes, links, serialized_groups) in zip(rows, aligned):
        n_best = sum(link_counts[link] == max_counts[link[1]] for link in links)
        results.append(
            (
                doc_id,
                *sizes,
                len(links),
                n_best,
                sum(map(link_counts.get, links)),
                serialized_groups,
            )
        )
    return sort_null_safe(results)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(boundaries=st.tuples(*[st.sets(st.integers(1, 59))] * 2))
def test_pointer_jumping_splits_groups_at_shared_token_boundaries(boundaries):
    end_offsets = [sorted({*offsets, 60}) for offsets in boundaries]
    batch_a, batch_b = (
        TokenBatch(
            np.zeros(len(offsets), np.int32),
            np.array([len(offsets)]),
            np.diff(offsets, prepend=0),
        )
        for offsets in end_offsets
    )
    shared_offsets = set(end_offsets[0]) & set(end_offsets[1])
    expected = [
        [0, *accumulate(end in shared_offsets for end in offsets[:-1])]
        for offsets in end_offsets
    ]
    assert [
        group_ids.tolist() for group_ids in assign_alignment_groups(batch_a, batch_b)
    ] == expected


def test_single_group_can_span_100k_staggered_tokens():
    widths = np.array([2] * 10**5 + [1])
    batch_a, batch_b = (
        TokenBatch(
            np.zeros(len(token_widths), np.int32),
            np.array([len(token_widths)]),
            token_widths,
        )
        for token_widths in (widths, widths[::-1])
    )
    assert not any(
        group_ids.any() for group_ids in assign_alignment_groups(batch_a, batch_b)
    )


@pytest.mark.parametrize(
    "max_shared_pairs",
    [10**6, 200, 0],
    ids=["shared counts", "some of each", "joined counts"],
)
def test_edge_case_rows_match_reference_alignment(
    spark, large_table_plans, pair, max_shared_pairs
):
    rng = Random(3)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 12)))
        for _ in range(1_500)
    ]
    rows = [
        *enumerate([*texts, generate_random_text(rng, 300), "a ▁b", "▁"], 100),
        *make_edge_case_rows(),
        *[(99, "a hot row")] * 700,
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    aligned = materialize(align_tokens(docs, pair), "aligned")
    result = with_link_support(
        aligned, count_links(aligned, pair), pair, max_shared_pairs
    )
    assert result.columns == [*docs.columns, "ids_a", "ids_b", "groups", *COUNT_COLUMNS]
    assert sort_null_safe(
        values(result, "doc_id", *COUNT_COLUMNS, "groups")
    ) == _reference_alignment(rows)


def test_salted_join_receives_only_rare_pair_links(spark, large_table_plans, pair):
    rows = [
        (row["doc_id"], row["text"])
        for row in stored_rows(data_folder("sf0.001"), "documents")
    ]
    docs = documents(spark, rows).selectExpr(
        "*", "doc_id AS other_pairs", "doc_id AS number"
    )
    aligned = materialize(align_tokens(docs, pair), "aligned")
    link_counts = materialize(count_links(aligned, pair), "counts")
    with patch.object(
        alignment, "salted_join", wraps=alignment.salted_join
    ) as join_spy:
        result = with_link_support(
            aligned, link_counts, pair, max_shared_pairs=link_counts.count() // 2
        )
    assert (
        0 < join_spy.call_args.args[0].count() < 0.1 * sum(values(aligned, "n_links"))
    )
    assert sort_null_safe(
        values(result, "other_pairs", *COUNT_COLUMNS, "groups")
    ) == _reference_alignment(rows)


def test_token_alignments_query_matches_reference_alignment(spark):
    input_dir = data_folder("sf0.001")
    expected = _reference_alignment(
        [(row["doc_id"], row["text"]) for row in stored_rows(input_dir, "documents")]
    )
    expected_hashed = [
        (*counts, sha256(groups.encode()).hexdigest() if groups else "")
        for *counts, groups in expected
    ]
    result = queries.token_alignments(spark, input_dir)
    assert result.dtypes == [
        *((name, "bigint") for name in ("doc_id", *COUNT_COLUMNS)),
        ("groups_sha256", "string"),
    ]
    assert sort_null_safe(values(result, *result.columns)) == sort_null_safe(
        expected_hashed
    )


@pytest.mark.parametrize(
    "max_shared_pairs", [10**6, -1], ids=["shared counts", "joined counts"]
)
def test_empty_input_yields_no_links_and_zero_support(spark, pair, max_shared_pairs):
    empty_df, non_empty_df = (
        align_tokens(documents(spark, texts), pair) for texts in ([], ["Hello", None])
    )
    link_counts = count_links(empty_df, pair)
    assert with_link_support(empty_df, link_counts, pair, max_shared_pairs).isEmpty()
    result = with_link_support(non_empty_df, link_counts, pair, max_shared_pairs)
    assert values(result, "n_links", "n_best", "count_sum") == [(0, 0, 0), (1, 0, 0)]
