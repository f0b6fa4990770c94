"""PII detection tests. All names, numbers and addresses are synthetic."""

import re
from collections import Counter
from functools import reduce
from random import Random

import numpy as np
import pytest
import regex

from hearthline.llm.pii import find_pii, train_pii_model
from hearthline.llm.pii_candidates import (
    AMBIGUOUS_GENERATORS,
    GIVEN_NAMES,
    Candidate,
    features,
)
from hearthline.llm.pii_examples import generate_pii_examples
from hearthline.llm.queries import train_default_pii_model
from tests.llm.annotated import parse_annotated_sentences
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import collect_rows, values

REDACTIONS = {
    "😀 jo.5@mail.example.com or 10.0.0.255": "😀 [EMAIL] or [IP]",
    "ring +1 (555) 010-4477 today": "ring [PHONE] today",
    "pay with 4111 1111 1111 1111.": "pay with [CARD].",
    "my card 4111 1111 1111 1111 09/31": "my card [ACCOUNT] 09/31",
    "Please call me on 555-010-4477.": "Please call me on [TELEPHONE].",
    "SSN: 321-45-6782": "SSN: [SSN]",
    "write to pat [at] example [dot] org": "write to [MAILBOX]",
    "Dr. Quill was born on 1984-03-12": "Dr. [NAME] was born on [BIRTHDATE]",
    "ship to 12 Larkspur Road, thanks": "ship to [ADDRESS], thanks",
    "IBAN DE89 3704 0044 0532 0130 00": "IBAN [IBAN]",
    "a login from 2001:db8::8a2e:7334": "a login from [HOST]",
}
NON_PII_TEXTS = [
    "order 555-010-4477",
    "published 1984-03-12",
    "at 12:30:45",
    "1914-1918",
    "3.141592",
    "Dear Customer,",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_default_pii_model(spark)


def _reference_rule_based_spans(text: str) -> list[tuple]:
    """Find rule-based PII spans (email, IP, card and phone) in plain Python."""

    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_card(value: str) -> bool:
        digits = extract_digits(value)[::-1]
        return (
            14 <= len(digits) <= 19
            and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2]))
            % 10
            == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_rule_based_spans_match_reference(spark, model):
    fragments = [
        "a",
        "_",
        "@",
        "b.c",
        "x@y.z",
        ".",
        " ",
        "-",
        "+1",
        "(",
        "é",
        "0",
        "1.2",
        ".0255",
        "256",
        "4111111111111111",
    ]
    rng = Random(9)
    texts = ["".join(rng.choices([*fragments, "55501"], k=14)) for _ in range(3_000)]
    kinds = set()
    for row in collect_rows(find_pii(documents(spark, texts), model)):
        rule_spans = [
            (span["kind"], span["start"], span["end"])
            for span in row["spans"]
            if span["certain"]
        ]
        assert rule_spans == _reference_rule_based_spans(row["text"])
        kinds |= {kind for kind, _, _ in rule_spans}
    assert kinds == {"email", "ip", "card", "phone"}


def test_redacts_based_on_format_and_context(spark, model):
    actual = dict(
        values(
            find_pii(documents(spark, [*REDACTIONS, *NON_PII_TEXTS]), model),
            "text",
            "redacted",
        )
    )
    assert actual == REDACTIONS | {text: text for text in NON_PII_TEXTS}


def _collect_model_spans(spark, model, texts: list[str]) -> set[tuple]:
    rows = collect_rows(find_pii(documents(spark, texts), model))
    model_spans = (
        (row["text"], span)
        for row in rows
        for span in row["spans"]
        if not span["certain"]
    )
    return {
        (text, span["kind"], span["start"], span["end"]) for text, span in model_spans
    }


def test_precision_and_recall_per_kind_on_annotated_sentences(spark, model):
    sentences = parse_annotated_sentences()
    labeled = {(text, *span) for text, spans in sentences.items() for span in spans}
    predicted = _collect_model_spans(spark, model, list(sentences))
    true_positives, labeled_counts, predicted_counts = (
        Counter(kind for _, kind, _, _ in spans)
        for spans in (labeled & predicted, labeled, predicted)
    )
    for kind, *_ in AMBIGUOUS_GENERATORS:
        assert (
            true_positives[kind]
            >= 0.9 * max(labeled_counts[kind], predicted_counts[kind])
            > 0
        ), (kind, labeled ^ predicted)


def test_model_spans_match_brute_force(spark, model):
    def predict_probability(feature_vector: list[float]) -> float:
        def find_leaf_index(levels: list) -> int:
            return reduce(
                lambda node, level: 2 * node
                + int(feature_vector[level[0][node]] > level[1][node]),
                levels,
                0,
            )

        trees, calibration_curve = model.classifier
        return np.interp(
            sum(leaves[find_leaf_index(levels)] for levels, leaves in trees),
            *calibration_curve,
        )

    texts = [*parse_annotated_sentences(), *REDACTIONS]
    expected = set()
    patterns = [
        regex.compile(generator.pattern, given_names=GIVEN_NAMES, ignore_unused=True)
        for generator in AMBIGUOUS_GENERATORS
    ]
    for text in texts:
        matches = (
            (generator, pattern.match(text, pos))
            for generator, pattern in zip(AMBIGUOUS_GENERATORS, patterns)
            for pos in range(len(text))
        )
        candidates = [
            Candidate(0, *match.span(), generator.kind, generator.check(match[0]))
            for generator, match in matches
            if match
        ]
        scores = {
            candidate: predict_probability(
                features(text, candidate, model.common_words)
            )
            for candidate in candidates
        }
        rule_positions = {
            pos
            for _, start, end in _reference_rule_based_spans(text)
            for pos in range(start, end)
        }
        selected_positions = set()
        for candidate in sorted(
            candidates, key=lambda c: (-scores[c], c.start - c.end, c.start)
        ):
            positions = set(range(candidate.start, candidate.end))
            if (
                scores[candidate] >= model.thresholds[candidate.kind]
                and positions - rule_positions
                and not positions & selected_positions
            ):
                selected_positions |= positions
                expected.add((text, candidate.kind, candidate.start, candidate.end))
    assert _collect_model_spans(spark, model, texts) == expected


def test_precision_and_recall_on_examples_from_different_seed(spark, model):
    examples_df = generate_pii_examples(spark, per_case=30, seed=1).withColumnRenamed(
        "spans", "marked"
    )
    rows = collect_rows(find_pii(examples_df, model))
    outcomes = [
        (
            bool(row["marked"]),
            any(not span["certain"] for span in row["spans"]),
            bool(row["spans"]),
        )
        for row in rows
    ]
    assert sum(has_pii and detected for has_pii, _, detected in outcomes) > 0.95 * sum(
        has_pii for has_pii, _, _ in outcomes
    )
    assert sum(
        has_pii and model_detected for has_pii, model_detected, _ in outcomes
    ) > 0.95 * sum(model_detected for _, model_detected, _ in outcomes)


def test_untrained_model_redacts_only_rule_based_spans(spark):
    untrained_model = train_pii_model(
        generate_pii_examples(spark, per_case=0), frozenset()
    )
    docs = documents(spark, ["call 555-010-4477 or a@b.example"])
    assert values(find_pii(docs, untrained_model), "redacted") == [
        "call 555-010-4477 or [EMAIL]"
    ]


@pytest.mark.parametrize(
    "rows",
    [[*make_edge_case_rows(), (10, "9" * 200_000 + ".1.1.1 @")], []],
    ids=["odd rows", "no rows"],
)
def test_edge_case_rows_without_pii_are_unchanged(spark, model, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    result_df = find_pii(docs, model)
    assert result_df.columns == [*docs.columns, "redacted"]
    assert [
        (row["spans"], row["redacted"] == (row["text"] or ""))
        for row in collect_rows(result_df)
    ] == [([], True)] * len(rows)
