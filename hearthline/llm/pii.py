"""Detect and redact PII using high-recall candidate generators and a calibrated boosted-tree classifier.

Well-formed emails, IPv4 addresses, card numbers and international phone numbers are always redacted. Ambiguous
values, such as bare numbers or dates, produce one candidate per possible PII kind and are classified by format and
context. Scanning takes a single pass with no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.llm.boosting import CalibratedTrees, fit_calibrated
from hearthline.llm.frames import (
    apply_arrow_udf,
    to_struct_array,
    text_or_empty,
    with_struct_fields,
)
from hearthline.llm.pii_candidates import (
    CERTAIN_GENERATORS,
    AMBIGUOUS_GENERATORS,
    FEATURE_COUNT,
    KINDS,
    Candidate,
    features,
    generate_candidates,
)

NUM_FOLDS = 4
CANDIDATE_BATCH_SIZE = 20_000

_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "score": pa.float64(),
        "certain": pa.bool_(),
    }
)
_RESULT_SCHEMA = "struct<spans array<struct<kind string, start int, end int, score double, certain boolean>>, redacted string>"
_CANDIDATE_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "label": pa.int32(), "features": pa.list_(pa.float64())}
)
_CANDIDATES_SCHEMA = "array<struct<kind string, label int, features array<double>>>"


class Span(NamedTuple):
    """A span of PII in a text. Offsets are zero-based code point positions, and `end` is exclusive."""

    kind: str
    start: int
    end: int
    score: float
    certain: bool


class PiiModel(NamedTuple):
    """A calibrated classifier with a probability threshold for each PII kind it can accept."""

    classifier: CalibratedTrees
    thresholds: dict[str, float]
    common_words: frozenset[str]

    def accepted(
        self, texts: list[str], candidates: Iterator[Candidate]
    ) -> Iterator[tuple[Candidate, float]]:
        """Yield (candidate, probability) for each candidate that meets the threshold for its kind."""
        while batch := list(islice(candidates, CANDIDATE_BATCH_SIZE)):
            feature_matrix = np.array(
                [
                    features(texts[candidate.text], candidate, self.common_words)
                    for candidate in batch
                ],
                float,
            )
            scored = zip(batch, self.classifier.probabilities(feature_matrix).tolist())
            yield from (
                (candidate, score)
                for candidate, score in scored
                if score >= self.thresholds.get(candidate.kind, np.inf)
            )


def _label_candidates(
    examples: pa.StructArray, common_words: frozenset[str]
) -> pa.Array:
    """Generate labeled candidates for each example. Positives exactly match an annotation's kind and offsets."""
    texts = examples.field("text").to_pylist()
    labeled_candidates = [[] for _ in range(len(examples))]
    annotations = [
        {(span["kind"], span["start"], span["end"]) for span in spans or () if span}
        for spans in examples.field("spans").to_pylist()
    ]
    for candidate in generate_candidates(
        examples.field("text"), AMBIGUOUS_GENERATORS, overlapped=True
    ):
        is_positive = (candidate.kind, candidate.start, candidate.end) in annotations[
            candidate.text
        ]
        feature_vector = np.array(
            features(texts[candidate.text], candidate, common_words), float
        )
        labeled_candidates[candidate.text].append(
            (candidate.kind, int(is_positive), feature_vector)
        )
    return pa.array(labeled_candidates, pa.list_(_CANDIDATE_ARROW_TYPE))


def _threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, target_precision: float
) -> float:
    """Return the lowest threshold in 0.50, 0.51, ..., 0.99 that meets the target precision, or inf if none does."""
    for threshold in np.arange(50, 100) / 100:
        accepted_labels = labels[probabilities >= threshold]
        if len(accepted_labels) and accepted_labels.mean() >= target_precision:
            return float(threshold)
    return np.inf


def train_pii_model(
    examples: DataFrame,
    common_words: frozenset[str],
    target_precision: float = 0.95,
    max_candidates: int = 50_000,
    num_rounds: int = 60,
    max_depth: int = 6,
) -> PiiModel:
    """Train a model on rows of `text` and `spans`, an array of (kind, start, end) annotating all PII in the text.

    Candidates are generated in Spark, and the classifier is fitted on at most `max_candidates` of them. Each kind's
    threshold is tuned on out-of-fold probabilities to reach `target_precision`. Examples with the same value in the
    optional `template` column share a fold, so thresholds are tuned on templates the classifier has not seen. A kind
    that cannot reach the target precision, or has no examples, is never predicted. Null spans are ignored and
    examples are deduplicated. `common_words` is used to distinguish capitalized common words from names.
    """
    fold_key = F.xxhash64(
        "template" if "template" in examples.columns else "text"
    ).alias("example")
    deduplicated_df = examples.select(
        text_or_empty().alias("text"), "spans", fold_key
    ).distinct()
    label_batch = partial(_label_candidates, common_words=common_words)
    candidates_col = apply_arrow_udf(
        label_batch, F.struct("text", "spans"), _CANDIDATES_SCHEMA
    )
    candidates_df = deduplicated_df.select("example", F.inline(candidates_col))
    sample = (
        candidates_df.orderBy(F.xxhash64("example", "features"), "label")
        .limit(max_candidates)
        .toArrow()
    )
    feature_matrix = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(-1, FEATURE_COUNT)
    )
    kinds = sample["kind"].to_numpy()
    labels = sample["label"].to_numpy()
    folds = sample["example"].to_numpy() % NUM_FOLDS
    classifier, oof_probabilities = fit_calibrated(
        feature_matrix, labels, folds, num_rounds, max_depth
    )
    thresholds = {
        kind: _threshold_for_precision(
            oof_probabilities[kinds == kind], labels[kinds == kind], target_precision
        )
        for kind in set(kinds)
    }
    return PiiModel(classifier, thresholds, common_words)


def _resolve_overlaps(spans: list[Span], text_length: int) -> list[Span]:
    """Keep all certain spans, then greedily select ambiguous spans by descending score.

    An ambiguous span is dropped if certain spans fully cover it or it overlaps an already selected ambiguous span.
    """
    certain_mask = np.zeros(text_length, bool)
    ambiguous_mask = np.zeros(text_length, bool)
    selected = []
    for span in sorted(
        spans, key=lambda s: (not s.certain, -s.score, s.start - s.end, s.start)
    ):
        span_slice = slice(span.start, span.end)
        if span.certain or not (
            certain_mask[span_slice].all() or ambiguous_mask[span_slice].any()
        ):
            (certain_mask if span.certain else ambiguous_mask)[span_slice] = True
            selected.append(span)
    return sorted(selected, key=lambda s: (s.start, KINDS.index(s.kind)))


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def _scan(batch: pa.Array, model: PiiModel) -> pa.Array:
    texts = batch.to_pylist()
    spans_by_row = defaultdict(list)
    for candidate in generate_candidates(batch, CERTAIN_GENERATORS, overlapped=False):
        if candidate.valid:
            spans_by_row[candidate.text].append(
                Span(candidate.kind, candidate.start, candidate.end, 1.0, True)
            )
    for candidate, score in model.accepted(
        texts, generate_candidates(batch, AMBIGUOUS_GENERATORS, overlapped=True)
    ):
        spans_by_row[candidate.text].append(
            Span(candidate.kind, candidate.start, candidate.end, score, False)
        )
    spans = [
        _resolve_overlaps(spans_by_row[i], len(text)) if i in spans_by_row else []
        for i, text in enumerate(texts)
    ]
    return to_struct_array(
        spans=pa.array(spans, pa.list_(_SPAN_ARROW_TYPE)),
        redacted=pa.array(map(_redact_spans, texts, spans), pa.string()),
    )


def find_pii(docs_df: DataFrame, model: PiiModel) -> DataFrame:
    """Detect PII in the `text` column and add `spans` and `redacted` columns.

    `spans` holds (kind, start, end, score, certain), sorted by start and then kind. In `redacted`, each span is
    replaced by a placeholder for its kind, such as [EMAIL]. Overlapping spans are merged into one placeholder using
    the first span's kind. Score ties between overlapping ambiguous spans go to the longest, then the earliest. Null
    and empty texts produce no spans and an empty redacted string. Rows are processed independently.
    """
    return with_struct_fields(
        docs_df,
        apply_arrow_udf(
            lambda texts: _scan(texts, model), text_or_empty(), _RESULT_SCHEMA
        ),
    )
