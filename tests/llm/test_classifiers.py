"""Test classifier accuracy on held-out data. The low-quality and toxic examples are synthetic."""

import math
from functools import reduce
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import regex
from xxhash import xxh3_64_intdigest

from hearthline.llm import quality, toxicity
from hearthline.llm.boosting import fit_calibrated, fit_isotonic_curve
from hearthline.llm.training import labelled_sample
from hearthline.llm.words import PUNCTUATION
from tests.llm.corpora import (
    documents,
    labels,
    make_edge_case_rows,
    generate_random_text,
    sort_null_safe,
    with_conflicting_columns,
)
from tests.support import collect_rows, values

TRAIN_SIZE = 400


def _make_quality_text(number: int) -> str:
    rng = Random(number)
    words = generate_random_text(rng, rng.randint(20, 120)).split()
    low_quality_texts = [
        " | ".join(words),
        " ".join(word for word in words[:9] for _ in range(8)),
        "$$$ ".join(words),
    ]
    return " ".join(words) if number % 4 else rng.choice(low_quality_texts)


def _make_toxicity_text(number: int) -> str:
    rng = Random(number)
    words = generate_random_text(rng, rng.randint(20, 120)).split()
    for _ in range(0 if number % 4 else 2):
        toxic_term = rng.choice(
            [
                "you 1d10t!",
                "m0r0n",
                "LOSER",
                "zorgwump",
                "grubnik" + generate_random_text(rng, 1),
            ]
        )
        words.insert(rng.randrange(len(words)), toxic_term)
    return " ".join(words)


@pytest.fixture(scope="module")
def quality_model(spark):
    labels_df = labels(
        spark,
        "quality",
        [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(TRAIN_SIZE)],
    )
    return quality.train_quality_model(
        documents(spark, [*map(_make_quality_text, range(TRAIN_SIZE))]), labels_df
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    labels_df = labels(
        spark, "toxic", [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(TRAIN_SIZE)]
    )
    return toxicity.train_toxicity_model(
        documents(spark, [*map(_make_toxicity_text, range(TRAIN_SIZE))]), labels_df
    )


def test_drops_only_low_quality_held_out_documents(spark, quality_model):
    docs = documents(
        spark,
        [
            (doc_id, _make_quality_text(doc_id))
            for doc_id in range(TRAIN_SIZE, TRAIN_SIZE + 200)
        ],
    )
    retained_ids = values(quality.drop_low_quality(docs, quality_model), "doc_id")
    assert retained_ids == [
        doc_id for doc_id in range(TRAIN_SIZE, TRAIN_SIZE + 200) if doc_id % 4
    ]


def _reference_embedding_indices(text: str, num_buckets: int) -> list[int]:
    """Return the embedding index of each text feature, hashed with pure-Python integer arithmetic."""

    def hash_ngram(ngram: list[int]) -> int:
        state = reduce(
            lambda acc, x: (acc * 0x9E3779B97F4A7C15 + x) % 2**64, ngram, len(ngram)
        )
        for shift, multiplier in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            state = (state ^ state >> shift) * multiplier % 2**64
        return state

    words = text.encode().split()
    hashes = [xxh3_64_intdigest(word) for word in words]
    hashes += [
        hash_ngram(bigram) for bigram in pairwise(hashes) if bigram[0] != bigram[1]
    ]
    for code_points in ([*map(ord, f"<{word.decode()}>")] for word in words):
        hashes += [
            hash_ngram(code_points[start : start + size])
            for size in (3, 4)
            for start in range(len(code_points) - size + 1)
        ]
    return [
        0,
        *(1 for left, right in pairwise(words) if left == right),
        *(feature_hash % (num_buckets - 2) + 2 for feature_hash in hashes),
    ]


def test_quality_score_is_softmax_of_mean_embedding(spark):
    rng = np.random.default_rng(0)
    model = quality.QualityModel(
        *(rng.normal(size=shape) for shape in ((999, 8), (8, 2), 2))
    )
    texts = [
        "",
        "a",
        "😀 a a",
        *(
            f"{_make_quality_text(1)} {_make_quality_text(size)[:size]}"
            for size in range(0, 400, 40)
        ),
    ]
    for text, score in values(
        quality.score_quality(documents(spark, texts), model), "text", "score"
    ):
        indices = _reference_embedding_indices(text, 999)
        exp_logits = np.exp(
            model.embeddings[indices].mean(axis=0) @ model.weights + model.biases
        )
        assert score == pytest.approx(exp_logits[1] / exp_logits.sum())
        expected_frequencies = {
            index: indices.count(index) / len(indices) for index in indices
        }
        assert dict(zip(*quality.feature_frequencies(text, 999))) == pytest.approx(
            expected_frequencies
        )


def _reference_toxicity_score(text: str, model: toxicity.ToxicityModel) -> float:
    """Compute the expected toxicity score without vectorization, iterating over words and trees."""
    words = text.split()
    term_weights = dict(zip(model.lexicons.terms.to_pylist(), model.lexicons.weights))
    trimmed = [word.lower().strip(PUNCTUATION) for word in words]
    num_words = max(len(words), 1)
    obfuscation_flags = [
        bool(regex.search(toxicity.OBFUSCATION_PATTERN, word)) for word in trimmed
    ]
    normalized = [
        word.translate(toxicity.DEOBFUSCATION_TABLE) if is_obfuscated else word
        for word, is_obfuscated in zip(trimmed, obfuscation_flags)
    ]
    insult_count = sum(word in toxicity.INSULTS for word in normalized)
    features = [math.log(num_words), insult_count, insult_count / num_words]
    for terms in (normalized, [word[:5] + " " for word in normalized]):
        weights = sorted(
            [term_weights.get(term, 0) for term in terms] + [0, 0], reverse=True
        )
        features += [
            *weights[:2],
            sum(weight**2 for weight in weights),
            sum(weight**2 for weight in weights) / num_words,
        ]
    pronoun_positions = [
        i for i, word in enumerate(normalized) if word in toxicity.SECOND_PERSON
    ]
    insult_positions = [
        i
        for i, word in enumerate(normalized)
        if word in toxicity.INSULTS or term_weights.get(word, 0) >= 0.5
    ]
    proximity = max(
        (
            1 / abs(a - b)
            for a in pronoun_positions
            for b in set(insult_positions) - set(pronoun_positions)
        ),
        default=0,
    )
    features += [len(pronoun_positions) / num_words, proximity]
    style_counts = sum(word.isupper() and len(word) > 2 for word in words), len(
        "".join(words)
    ) - len("".join(normalized))
    features += [
        count / num_words
        for count in (*style_counts, text.count("!"), sum(obfuscation_flags))
    ]
    margin = 0
    for levels, leaves in model.classifier.trees:
        margin += leaves[
            reduce(
                lambda node, level: 2 * node
                + int(features[level[0][node]] > level[1][node]),
                levels,
                0,
            )
        ]
    return np.interp(margin, *model.classifier.curve)


def test_toxicity_scores_match_reference_implementation(spark, toxicity_model):
    texts = [
        "",
        "YOU are an id10t!!",
        *map(_make_toxicity_text, range(TRAIN_SIZE, TRAIN_SIZE + 80)),
    ]
    for text, score in values(
        toxicity.score_toxicity(documents(spark, texts), toxicity_model),
        "text",
        "score",
    ):
        assert score == pytest.approx(_reference_toxicity_score(text, toxicity_model))


def test_lexicon_learns_all_discriminative_terms(spark):
    toxic_text = " ".join(f"{i}x" for i in range(10_000, 16_000))
    docs = documents(
        spark, [f"{doc_id} {toxic_text * (doc_id < 20)}" for doc_id in range(200)]
    )
    labels_df = labels(
        spark, "toxic", [(doc_id, int(doc_id < 20)) for doc_id in range(200)]
    )
    model = toxicity.train_toxicity_model(docs, labels_df)
    assert model.lexicons.weigh(pa.array(toxic_text.split())).min() > 0


def test_detects_held_out_toxicity_even_at_end_of_long_text(spark, toxicity_model):
    rows = [
        (doc_id, _make_toxicity_text(doc_id))
        for doc_id in range(TRAIN_SIZE, TRAIN_SIZE + 200)
    ]
    rows.append((0, generate_random_text(Random(0), 5_000) + " you idiot zorgwump"))
    scores = dict(
        values(
            toxicity.score_toxicity(documents(spark, rows), toxicity_model),
            "doc_id",
            "score",
        )
    )
    assert scores[0] >= 0.5
    assert (
        sum((score >= 0.5) != (doc_id % 4 == 0) for doc_id, score in scores.items())
        <= 4
    )


def test_dense_features_match_hand_computed_values():
    lexicons = toxicity.Lexicons(
        pa.array(["idiot"]), pa.array(["zorg", "grubn "]), np.array([0.9, 0.5])
    )
    rows = toxicity.dense_features(
        pa.array(["YOU are an id10t!! grubniks, zorg", "you", "idiot"]), lexicons
    )
    first_row, *other_rows = (dict(zip(toxicity.FEATURE_NAMES, row)) for row in rows)
    expected = {
        "given_density": 1 / 6,
        "word_top": 0.9,
        "stem_top": 0.5,
        "second_person_nearness": 1 / 3,
    }
    expected |= {
        "capitals_rate": 1 / 6,
        "punctuation_rate": 3 / 6,
        "exclamation_rate": 2 / 6,
        "obfuscation_rate": 1 / 6,
    }
    assert {name: first_row[name] for name in expected} == pytest.approx(expected)
    assert [row["second_person_nearness"] for row in other_rows] == [0, 0]


@pytest.mark.parametrize("name", ["quality", "toxicity"])
def test_edge_case_scores_depend_only_on_text(spark, request, name):
    score_fn = {"quality": quality.score_quality, "toxicity": toxicity.score_toxicity}[
        name
    ]
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    scored = score_fn(docs, request.getfixturevalue(f"{name}_model"))
    rows = collect_rows(scored)
    assert scored.columns == docs.columns and len(rows) == len(make_edge_case_rows())
    assert all(0 <= row["score"] <= 1 for row in rows)
    texts = [(row["text"] or "").strip() for row in rows]
    assert len({(text, row["score"]) for text, row in zip(texts, rows)}) == len(
        set(texts)
    )


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), []], ids=["odd rows", "no rows"]
)
def test_models_trained_without_bad_examples_reject_nothing(spark, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    test_docs = documents(spark, ["$$$ idiot"])
    high_quality_model = quality.train_quality_model(
        docs, labels(spark, "quality", [(1, 1), (6, 1), (None, 0), (8, None)])
    )
    non_toxic_model = toxicity.train_toxicity_model(
        docs, labels(spark, "toxic", [(1, 0), (6, 0), (None, 1), (8, None)])
    )
    assert values(quality.score_quality(test_docs, high_quality_model), "score") == [1]
    assert values(toxicity.score_toxicity(test_docs, non_toxic_model), "score") == [0]
    assert (
        quality.drop_low_quality(docs, high_quality_model).count()
        == len(toxicity.score_toxicity(docs, non_toxic_model).collect())
        == len(rows)
    )


def test_models_trained_on_only_bad_examples_reject_everything(spark):
    docs, test_docs = documents(spark, ["$$$ idiot", "### fool"]), documents(
        spark, ["ka lo mi"]
    )
    low_quality_model = quality.train_quality_model(
        docs, labels(spark, "quality", [(0, 0), (1, 0)])
    )
    toxic_model = toxicity.train_toxicity_model(
        docs, labels(spark, "toxic", [(0, 1), (1, 1)])
    )
    assert values(quality.score_quality(test_docs, low_quality_model), "score") == [0]
    assert values(toxicity.score_toxicity(test_docs, toxic_model), "score") == [1]


def test_sample_of_small_corpus_subset_includes_minority_class(spark):
    docs = documents(spark, [f"text {doc_id:05d}" for doc_id in range(5_000)])
    labels_df = spark.range(500_000).selectExpr(
        "id AS doc_id", "int(id % 2500 > 0) AS good"
    )
    assert (
        values(labelled_sample(docs, labels_df, "good", 100, 10**6), "label")
        == [0] * 2 + [1] * 98
    )
    assert 0 in values(labelled_sample(docs, labels_df, "good", 100, 100), "label")


def test_sample_respects_size_limits_and_resolves_label_conflicts(spark):
    docs = documents(spark, [f"text {doc_id:05d}" for doc_id in range(100)])
    labels_df = labels(spark, "good", [(doc_id, doc_id % 2) for doc_id in range(100)])
    assert [
        labelled_sample(docs, labels_df, "good", *limits).count()
        for limits in ((7, 1_000), (50, 255))
    ] == [7, 25]

    edge_case_docs = documents(
        spark,
        [(1, "b"), (1, "a"), (2, "c"), (3, "c"), (4, None), (5, "d"), (6, "long" * 50)],
    )
    conflicting_labels = labels(
        spark, "good", [(1, 0), (1, 1), (2, 0), (3, 1), (4, 0), (5, 7), (6, 1)]
    )
    sample = values(
        labelled_sample(edge_case_docs, conflicting_labels, "good", 10, 1_000),
        "text",
        "label",
    )
    assert sort_null_safe(sample) == [("", 0), ("a", 1), ("c", 1)]


def test_isotonic_regression_pools_violators():
    scores, rates = fit_isotonic_curve(
        np.array([1.0, 2, 3, 4, 5, 5]), np.array([0, 1, 0, 0, 1, 1])
    )
    assert scores.tolist() == [1, 3, 5] and rates.tolist() == pytest.approx(
        [0, 1 / 3, 1]
    )


def test_boosted_trees_learn_feature_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.random((6_000, 3))
    true_probabilities = np.where(
        (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6), 0.8, 0.1
    )
    targets = (rng.random(6_000) < true_probabilities).astype(int)
    model, _ = fit_calibrated(
        features[:5_000], targets[:5_000], np.arange(5_000) % 3, rounds=30, depth=3
    )
    assert (
        np.abs(
            model.probabilities(features[5_000:]) - true_probabilities[5_000:]
        ).mean()
        < 0.06
    )
