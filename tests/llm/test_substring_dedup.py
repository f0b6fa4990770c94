from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from hearthline.llm.count_min import MAX_COUNT, with_estimated_counts
from hearthline.llm.substring_dedup import remove_repeated_passages
from hearthline.sources.scratch import materialize
from tests.llm.corpora import (
    Row,
    documents,
    make_edge_case_rows,
    generate_random_text,
    sort_null_safe,
    with_conflicting_columns,
)
from tests.support import collect_rows, values


def _reference_dedup(rows: list[Row], window: int) -> list[tuple]:
    words_by_doc = [(text or "").encode().split() for _, text in rows]
    ngrams_by_doc = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    results = []
    for (doc_id, _), words, ngrams in zip(rows, words_by_doc, ngrams_by_doc):
        duplicate_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        results.append(
            (
                doc_id,
                [
                    word
                    for pos, word in enumerate(words)
                    if pos not in duplicate_positions
                ],
                len(words),
                len(duplicate_positions),
            )
        )
    return sort_null_safe(results)


def _run_dedup(docs, *args: int) -> list[tuple]:
    rows = collect_rows(remove_repeated_passages(docs, *args))
    return sort_null_safe(
        [
            (
                row["doc_id"],
                row["text"].encode().split(),
                row["n_words"],
                row["n_removed"],
            )
            for row in rows
        ]
    )


def test_count_min_sketch_never_underestimates_and_rarely_overestimates(
    spark, large_table_plans
):
    key = (
        F.when(F.col("id") < 10_000, 0)
        .when(F.col("id") < 13_000, F.col("id") % 1_000 + 1)
        .otherwise(F.col("id"))
    )
    rows = values(
        with_estimated_counts(
            spark.range(30_000).withColumn("key", F.xxhash64(key)), "key"
        ),
        "key",
        "estimate",
    )
    counts = Counter(key for key, _ in rows)
    errors = [estimate - min(counts[key], MAX_COUNT) for key, estimate in rows]
    assert len(rows) == 30_000 and min(errors) == 0
    assert 0 < sum(error > 0 for error in errors) < 0.04 * len(rows)


@pytest.mark.parametrize(("window", "anchor"), [(1, 1), (9, 3), (9, 20)])
def test_small_vocabulary_texts_match_brute_force(spark, window, anchor):
    rng = Random(window + anchor)
    texts = [" ".join(rng.choices("aaabc", k=rng.randrange(40))) for _ in range(60)]
    rows = list(enumerate([*texts, "z " * 10, "y " * 9, "once"]))
    assert _run_dedup(documents(spark, rows), window, anchor) == _reference_dedup(
        rows, window
    )


def test_removes_repeated_passages_of_at_least_35_words_regardless_of_frequency(
    spark, large_table_plans
):
    rng = Random(2)
    passages = [generate_random_text(rng, 35), generate_random_text(rng, 34), ""]
    rows = [
        (
            i,
            f"{generate_random_text(rng, 20)} <{i} {passages[i % 3]} {i}> {generate_random_text(rng, 20)}",
        )
        for i in range(300)
    ]
    actual = _run_dedup(documents(spark, rows))
    assert actual == _reference_dedup(rows, 35)
    assert {(doc_id % 3, n_removed) for doc_id, _, _, n_removed in actual} == {
        (0, 35),
        (1, 0),
        (2, 0),
    }


def test_heavily_duplicated_row_is_distributed_across_partitions(
    spark, large_table_plans
):
    rng = Random(3)
    repeated_text = generate_random_text(rng, 40)
    rows = [
        *[(0, repeated_text)] * 600,
        (1, f"{repeated_text} and more"),
        *((doc_id, generate_random_text(rng, 36)) for doc_id in range(2, 1_200)),
    ]
    deduped_df = remove_repeated_passages(materialize(documents(spark, rows), "docs"))
    actual = values(
        deduped_df.withColumn("task", F.spark_partition_id()),
        "doc_id",
        "n_removed",
        "task",
    )
    assert Counter(row[:2] for row in actual if row[1]) == {
        (0, 40): 600,
        (1, 40): 1,
    } and len(actual) == len(rows)
    assert (
        max(
            Counter(
                partition_id for doc_id, _, partition_id in actual if doc_id == 0
            ).values()
        )
        < 300
    )


def test_preserves_whitespace_of_retained_words(spark):
    docs = documents(spark, ["one\n\ntwo  a b\tc\nthree\r\n", "a\x0bb c", "A b c"])
    actual = values(remove_repeated_passages(docs, 3), "doc_id", "text")
    assert actual == [(0, "one\n\ntwo  three\r\n"), (1, ""), (2, "A b c")]


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), []], ids=["odd rows", "no rows"]
)
def test_edge_cases_match_reference(spark, rows):
    assert _run_dedup(
        with_conflicting_columns(documents(spark, rows))
    ) == _reference_dedup(rows, 35)
