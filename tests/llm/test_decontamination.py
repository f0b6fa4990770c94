from random import Random

import pytest

from hearthline.llm import decontamination
from hearthline.llm.decontamination import (
    SearchConfig,
    candidate_pairs,
    drop_contaminated,
    find_contamination,
)
from hearthline.llm.words import PUNCTUATION
from tests.llm.corpora import (
    Row,
    documents,
    make_edge_case_rows,
    generate_random_text,
    sort_null_safe,
    with_conflicting_columns,
)
from tests.support import values


def _make_benchmark_df(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def _brute_force_contamination(
    docs: list[Row], items: list[Row], search: SearchConfig
) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return [
            normalized
            for word in (text or "").encode().split()
            if (normalized := word.decode().lower().strip(PUNCTUATION))
        ]

    def make_shingles(tokens: list[str], width: int) -> set:
        return {
            tuple(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        }

    tokenized_items = [
        (item_id, tokens) for item_id, text in set(items) if (tokens := tokenize(text))
    ]
    item_shingles, pairs = [
        (item_id, make_shingles(tokens, min(len(tokens), search.shingle)))
        for item_id, tokens in tokenized_items
    ], []
    for doc_id, text in docs:
        doc_tokens = tokenize(text)
        widths = {min(len(tokens), search.shingle) for _, tokens in tokenized_items}
        doc_shingles = set().union(
            *(make_shingles(doc_tokens, width) for width in widths)
        )
        pairs += [
            (doc_id, item_id, len(shingles & doc_shingles) / len(shingles))
            for item_id, shingles in item_shingles
        ]
    return sort_null_safe([pair for pair in pairs if pair[2] >= search.containment])


def _collect_contamination(docs, benchmark, search: SearchConfig) -> list[tuple]:
    return sort_null_safe(
        values(
            find_contamination(docs, benchmark, search),
            "doc_id",
            "item_id",
            "containment",
        )
    )


@pytest.mark.parametrize(
    "search", [SearchConfig(), SearchConfig(shingle=8, containment=0.5, common_items=0)]
)
def test_full_and_partial_overlaps_match_brute_force_across_document_sizes(
    spark, search
):
    rng = Random(8)
    items = list(
        enumerate(
            generate_random_text(rng, rng.choice([3, 4, 5, 8, 14, 30, 60, 400]))
            for _ in range(40)
        )
    )
    rows = []
    for i in range(300):
        words = rng.choice(items)[1].split()
        excerpt = " ".join(
            words[: round(len(words) * rng.choice([0, 0.6, 0.82, 0.9, 1, 1]))]
        )
        prefix = generate_random_text(rng, rng.choice([0, 10, 300, 4_000]))
        rows.append(
            (
                i,
                f"{prefix} “{excerpt.upper() if i % 2 else excerpt}.” {generate_random_text(rng, 5)}",
            )
        )
    expected = _brute_force_contamination(rows, items, search)
    docs = documents(spark, rows)
    benchmark = _make_benchmark_df(spark, items)
    assert 80 < len(expected) < 250
    assert _collect_contamination(docs, benchmark, search) == expected
    retained_ids = values(drop_contaminated(docs, benchmark, search), "doc_id")
    assert retained_ids == sorted(
        set(range(300)) - {doc_id for doc_id, _, _ in expected}
    )


def test_higher_required_overlap_shortens_signatures_and_requires_more_matching_bins():
    min_matching_bins, resolution = SearchConfig().demands()
    assert resolution[1] > resolution[4] > resolution[9]
    assert 1 == min_matching_bins[1] < min_matching_bins[4] < min_matching_bins[9]


def test_items_of_one_to_four_words_require_full_match(spark):
    items = list(
        enumerate(["Quokka", "red herring!", "to be or", "Who wrote Moby Dick?"])
    )
    long_text = f"{generate_random_text(Random(1), 9_000)} a quokka, a Red Herring"
    texts = ["Who wrote Moby Dick?", "who wrote it", long_text, "to be", "or to be or"]
    matches = _collect_contamination(
        documents(spark, texts), _make_benchmark_df(spark, items), SearchConfig()
    )
    assert matches == [(0, 3, 1), (2, 0, 1), (2, 1, 1), (4, 2, 1)]


def test_common_prefix_causes_no_extra_candidates_or_missed_matches(
    spark, large_table_plans, monkeypatch
):
    monkeypatch.setattr(decontamination, "PIECE_BYTES", 500)
    rng = Random(9)
    common_prefix = "which of the following is the best answer to the question"
    items = [
        (
            item_id,
            f"{common_prefix} {item_id} {generate_random_text(rng, rng.randint(2, 20))}",
        )
        for item_id in range(2_000)
    ]
    rows = [
        (
            doc_id,
            f"{generate_random_text(rng, 50)} {common_prefix} {generate_random_text(rng, 50)}",
        )
        for doc_id in range(200)
    ]
    rows += [
        (200, " ".join(text for _, text in items[:60])),
        *[(201, items[99][1].partition(" ")[2])] * 100,
    ]
    docs = documents(spark, rows)
    benchmark = _make_benchmark_df(spark, items)
    assert (
        candidate_pairs(docs, benchmark.toDF("item", "text"), SearchConfig()).count()
        == 61
    )

    # This item consists mostly of the common prefix, so every document is a true match.
    items.append((-1, f"{common_prefix} here"))
    matches = _collect_contamination(
        docs, _make_benchmark_df(spark, items), SearchConfig()
    )
    assert (
        matches == _brute_force_contamination(rows, items, SearchConfig())
        and len(matches) > 300
    )


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    rows = make_edge_case_rows()
    items = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (None, rows[-1][1]),
        (4, rows[3][1][-200:]),
        (4, rows[3][1][-200:]),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    benchmark = _make_benchmark_df(spark, items)
    matches = _collect_contamination(docs, benchmark, SearchConfig())
    assert (
        matches == _brute_force_contamination(rows, items, SearchConfig())
        and len(matches) == 4
    )
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns and clean_docs.count() == len(rows) - 4


def test_handles_empty_inputs(spark):
    assert drop_contaminated(
        documents(spark, make_edge_case_rows()), _make_benchmark_df(spark, [])
    ).count() == len(make_edge_case_rows())
    assert find_contamination(
        documents(spark, []), _make_benchmark_df(spark, ["a b c d e f"])
    ).isEmpty()
