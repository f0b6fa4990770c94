import math
import re
import zlib
from collections import Counter
from hashlib import sha256
from random import Random

import pytest

from hearthline.llm import frames, queries
from hearthline.llm.resampling import (
    Features,
    fit_importance,
    resample,
    with_sample_ranks,
    with_weights,
)
from tests.llm.corpora import (
    Row,
    documents,
    make_edge_case_rows,
    generate_random_text,
    sort_null_safe,
    with_conflicting_columns,
)
from tests.support import data_folder, stored_rows, values

RESULT_COLUMNS = "doc_id", "n_features", "weight", "score", "rank"


def _reference_resample(
    rows: list[Row],
    target_texts: list,
    max_ngram: int = 2,
    num_buckets: int = 10_000,
    percent: int = 25,
) -> list:
    """Compute the expected importance resampling result (Gumbel top-k) in plain Python."""

    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(text: str | None) -> list[int]:
        words = tokenize(text)
        ngrams = [
            words[start : start + length]
            for length in range(1, max_ngram + 1)
            for start in range(len(words) - length + 1)
        ]
        return [zlib.crc32(b" ".join(ngram)) % num_buckets for ngram in ngrams]

    source_counts, target_counts = (
        Counter(b for text in texts for b in hash_ngrams(text))
        for texts in ([t for _, t in rows], target_texts)
    )
    totals = (source_counts.total() + num_buckets, target_counts.total() + num_buckets)
    scored = []
    ratios = {
        bucket: (target_counts[bucket] + 1) * totals[0] / ((count + 1) * totals[1])
        for bucket, count in source_counts.items()
    }
    log_ratios = {
        bucket: math.floor(1000 * math.log(ratio)) for bucket, ratio in ratios.items()
    }
    for doc_id, text in rows:
        feature_weights = [log_ratios[bucket] for bucket in hash_ngrams(text)]
        id_hash = int(
            sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16
        )
        weight = sum(feature_weights) // len(feature_weights) if feature_weights else 0
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        scored.append([doc_id, len(feature_weights), weight, score, None])
    eligible = [
        row for row, (_, text) in zip(scored, rows) if len(tokenize(text)) >= 20
    ]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, row in enumerate(eligible[: len(eligible) * percent // 100], 1):
        row[4] = rank
    return sort_null_safe([tuple(row) for row in scored])


def test_resampling_query_matches_reference(spark):
    data_dir = data_folder("sf0.01")
    rows = [(row["doc_id"], row["text"]) for row in stored_rows(data_dir, "documents")]
    expected = _reference_resample(
        rows, [row["text"] for row in stored_rows(data_dir, "benchmark")]
    )
    result_df = queries.resampled_documents(spark, data_dir)
    assert result_df.dtypes == [(name, "bigint") for name in RESULT_COLUMNS]
    assert sort_null_safe(values(result_df, *RESULT_COLUMNS)) == expected


@pytest.mark.parametrize(("longest", "percent"), [(1, 0), (2, 50), (4, 100)])
def test_edge_cases_ties_and_skew_match_reference(
    spark, large_table_plans, monkeypatch, longest, percent
):
    monkeypatch.setattr(frames, "PIECE_BYTES", 2_000)
    rng = Random(longest)
    rows = [
        *make_edge_case_rows(),
        (20, "A-b_c'D É é1 `x{y"),
        (21, "!?"),
        (22, "one"),
        *[(23, generate_random_text(rng, 25))] * 150,
    ]
    rows += [
        (doc_id, generate_random_text(rng, rng.randint(18, 24)))
        for doc_id in range(100, 400)
    ]
    target_texts = [None, "", generate_random_text(rng, 500), "a b c d É"]
    docs = with_conflicting_columns(documents(spark, rows))
    importance = fit_importance(
        docs, documents(spark, target_texts), Features(longest, buckets=97)
    )
    result_df = with_sample_ranks(with_weights(docs, importance), percent)
    assert result_df.columns == [
        *docs.columns,
        "n_words",
        "n_features",
        "weight",
        "rank",
    ]
    assert sort_null_safe(values(result_df, *RESULT_COLUMNS)) == _reference_resample(
        rows, target_texts, longest, 97, percent
    )


def test_sample_favors_target_distribution(spark):
    rng = Random(2)
    topics = [[f"{name}{i}" for i in range(30)] for name in ("law", "sport")]
    texts = [" ".join(rng.choices(topics[i % 2], k=40)) for i in range(400)]
    target_df = documents(spark, [" ".join(rng.choices(topics[0], k=9_000))])
    sampled_texts = values(resample(documents(spark, texts), target_df), "text")
    assert (
        len(sampled_texts) == 100 and sum("law" in text for text in sampled_texts) > 90
    )


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    rows = make_edge_case_rows()
    assert resample(empty_df, empty_df).isEmpty()
    docs = documents(spark, rows)
    ranked_df = with_sample_ranks(with_weights(docs, fit_importance(docs, empty_df)))
    assert sort_null_safe(values(ranked_df, *RESULT_COLUMNS)) == _reference_resample(
        rows, []
    )
