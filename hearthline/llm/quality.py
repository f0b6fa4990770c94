"""A quality classifier on supervised subword embeddings, based on Joulin et al., "Bag of tricks" (2017).

Words, word bigrams and character n-grams are hashed to the rows of an embedding table. A document is represented by
the mean of its feature embeddings and classified by a softmax layer. Both layers are trained with stochastic gradient
descent on a bounded sample. Scoring is a single scan with no shuffle.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.llm.frames import apply_arrow_udf, text_or_empty, with_struct_fields
from hearthline.llm.training import labelled_sample
from hearthline.llm.words import (
    Words,
    sliding_hashes,
    split_words,
    string_hashes,
    valid_window_starts,
)

CHAR_NGRAM_SIZES = (3, 4)
QUALITY_THRESHOLD = 0.7

# Two embedding rows are reserved: one for the end-of-text marker, and one for any bigram that repeats the same word.
END_ROW, ECHO_ROW = 0, 1
FIXED_ROWS = 2


class _Features(NamedTuple):
    """Embedding row indices for a batch, split into features per distinct word (spelling) and features per text."""

    spellings: np.ndarray
    spelling_rows: np.ndarray
    texts: np.ndarray
    text_rows: np.ndarray


def _extract_features(words: Words, buckets: int) -> _Features:
    def to_embedding_rows(hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(buckets - FIXED_ROWS)).astype(np.int32) + FIXED_ROWS

    delimited_words = "".join(
        f"<{spelling}>" for spelling in words.spellings.to_numpy(zero_copy_only=False)
    )
    code_points = np.frombuffer(delimited_words.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    word_ids = np.arange(len(words.spellings))
    word_hashes = string_hashes(words.spellings)
    char_word_ids = np.repeat(word_ids, pc.utf8_length(words.spellings).to_numpy() + 2)
    spellings = [word_ids]
    spelling_rows = [to_embedding_rows(word_hashes)]
    for ngram_size in CHAR_NGRAM_SIZES:
        starts = valid_window_starts(char_word_ids, ngram_size)
        spellings.append(char_word_ids[starts])
        spelling_rows.append(
            to_embedding_rows(sliding_hashes(code_points, ngram_size)[starts])
        )

    bigram_starts = valid_window_starts(words.owners, 2)
    is_repeat = words.codes[bigram_starts] == words.codes[bigram_starts + 1]
    bigram_rows = np.where(
        is_repeat,
        ECHO_ROW,
        to_embedding_rows(sliding_hashes(word_hashes[words.codes], 2)[bigram_starts]),
    )
    texts = [words.owners[bigram_starts], np.arange(words.text_count)]
    text_rows = [bigram_rows, np.full(words.text_count, END_ROW, np.int32)]
    return _Features(*map(np.concatenate, (spellings, spelling_rows, texts, text_rows)))


def feature_frequencies(text: str, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct embedding rows of a text's features and the relative frequency of each."""
    words = split_words(pa.array([text]))
    features = _extract_features(words, buckets)
    occurrences = np.bincount(words.codes, minlength=len(words.spellings))[
        features.spellings
    ]
    all_rows = np.concatenate(
        [np.repeat(features.spelling_rows, occurrences), features.text_rows]
    )
    rows, counts = np.unique(all_rows, return_counts=True)
    return rows, (counts / len(all_rows)).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()


class QualityModel(NamedTuple):
    """The embedding table and the softmax weights and biases for classes 0 (low quality) and 1 (high quality)."""

    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that a text is high quality."""
        # Both layers are linear, so tasks only need each row's contribution to the difference between the two logits.
        logit_diffs = self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])
        bias = float(self.biases[1] - self.biases[0])

        def predict_proba(texts: pa.Array) -> pa.Array:
            words = split_words(texts)
            features = _extract_features(words, len(logit_diffs))
            logit_sums = words.totals(
                np.bincount(features.spellings, logit_diffs[features.spelling_rows])
            )
            logit_sums += np.bincount(features.texts, logit_diffs[features.text_rows])
            feature_counts = words.totals(
                np.bincount(features.spellings)
            ) + np.bincount(features.texts)
            return pa.array(
                np.exp(-np.logaddexp(0, -(logit_sums / feature_counts + bias)))
            )

        return apply_arrow_udf(predict_proba, text, "double")


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    max_rows: int = 4_000,
    max_bytes: int = 16_000_000,
    buckets: int = 2**18,
    dimensions: int = 8,
    updates: int = 16_000,
    learning_rate: float = 1.0,
    seed: int = 0,
) -> QualityModel:
    """Train on the documents that `labels` marks, by `doc_id`, as 1 (high quality) or 0 (low quality).

    The sample is capped at `max_rows` documents and `max_bytes` of text; see `labelled_sample` for edge cases.
    Training runs for `updates` steps, reshuffling each epoch, with a learning rate that decays linearly to zero.
    If the sample has no low-quality documents, there is no basis for rejecting any, so the model scores every text 1.
    If it has only low-quality documents, the model scores every text 0.
    """
    sample = sorted(
        labelled_sample(docs, labels, label_col, max_rows, max_bytes).collect()
    )
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((buckets, dimensions), np.float32)
    weights = rng.normal(0, 1, (dimensions, 2)).astype(np.float32)
    if len(classes := {row.label for row in sample}) < 2:
        return QualityModel(
            embeddings,
            weights,
            np.array([0, -np.inf] if classes == {0} else [-np.inf, 0]),
        )

    biases = np.zeros(2, np.float32)
    examples = [(*feature_frequencies(row.text, buckets), row.label) for row in sample]
    epochs = [
        rng.permutation(len(examples))
        for _ in range(math.ceil(updates / len(examples)))
    ]
    for step, example_index in enumerate(np.concatenate(epochs)[:updates]):
        rows, frequencies, target = examples[example_index]
        vectors = embeddings.take(rows, axis=0)
        doc_embedding = frequencies @ vectors
        error = _softmax(doc_embedding @ weights + biases)
        error[target] -= 1
        error *= learning_rate * (1 - step / updates)
        embeddings[rows] = vectors - np.outer(frequencies, weights @ error)
        weights -= np.outer(doc_embedding, error)
        biases -= error
    return QualityModel(embeddings, weights, biases)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability that the document is high quality, based only on its full text.

    Null and empty texts are scored as texts with no words. Identical texts get identical scores.
    """
    return with_struct_fields(
        docs, F.struct(model.score(text_or_empty()).alias("score"))
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least `threshold`, unchanged. Duplicate rows are all kept or all dropped."""
    return docs.filter(model.score(text_or_empty()) >= threshold)
