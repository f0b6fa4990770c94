"""A toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration.

The features are the match densities of three lexicons, the proximity of insults to second-person pronouns, and the rates
of capitalization, punctuation and obfuscated spellings. One lexicon is predefined. The other two, of words and of stems,
are learned from the labels, so the classifier also works in languages without a curated list of insults.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.llm.boosting import CalibratedTrees, fit_calibrated
from hearthline.llm.frames import (
    apply_arrow_udf,
    to_list_array,
    text_or_empty,
    with_struct_fields,
)
from hearthline.llm.training import labelled_sample
from hearthline.llm.words import Words, normalize_words, split_words
from hearthline.sources.scratch import materialize

# Common English insults, used as the default predefined lexicon.
INSULTS = (
    "asshole bastard bitch coward creep cretin dumb dumbass fool freak idiot imbecile jerk loser moron pathetic scum "
    "scumbag stupid ugly worthless"
).split()

# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON = "you your yours yourself you're u ur tu toi vous votre du dich dir dein deine tú usted ustedes".split()

# Map leetspeak characters back to letters and strip separators inserted to obfuscate a word.
DEOBFUSCATION_TABLE = str.maketrans("013457@$!", "oieastasi", "*._-")
OBFUSCATION_PATTERN = r"\pL[013457@$!*._]+\pL"

FEATURE_NAMES = (
    *("log_words", "given_count", "given_density"),
    *("word_top", "word_runner_up", "word_sum", "word_density"),
    *("stem_top", "stem_runner_up", "stem_sum", "stem_density"),
    *("second_person_rate", "second_person_nearness"),
    *("capitals_rate", "punctuation_rate", "exclamation_rate", "obfuscation_rate"),
)
STEM_LENGTH = 5
NUM_FOLDS = 5

# Minimum weight for a learned word to count as an insult in the pronoun proximity feature.
INSULT_WEIGHT = 0.5


class Lexicons(NamedTuple):
    """The predefined words and the learned terms with their weights. Stems are marked by a trailing space."""

    given: pa.Array
    terms: pa.Array
    weights: np.ndarray

    def weigh(self, terms: pa.Array) -> np.ndarray:
        """Look up the learned weight of each term, defaulting to 0 for unknown terms."""
        return np.append(self.weights, 0)[
            pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
        ]


def _to_numpy_mask(values: pa.BooleanArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _deobfuscate(vocab: pa.Array) -> tuple[pa.Array, pa.BooleanArray]:
    """Return the normalized, deobfuscated words and a mask of those that were obfuscated."""
    normalized = normalize_words(vocab)
    is_obfuscated = pc.match_substring_regex(normalized, OBFUSCATION_PATTERN)
    restored = [
        word.translate(DEOBFUSCATION_TABLE)
        for word in normalized.filter(is_obfuscated).to_pylist()
    ]
    return (
        pc.replace_with_mask(
            normalized, is_obfuscated, pa.array(restored, normalized.type)
        ),
        is_obfuscated,
    )


def _stems(normalized: pa.Array) -> pa.Array:
    return pc.utf8_replace_slice(normalized, STEM_LENGTH, 2**31, " ")


def _terms(texts: pa.Array) -> pa.Array:
    """Extract the distinct words and stems of each text."""
    words = split_words(texts)
    normalized, _ = _deobfuscate(words.spellings)
    terms = pa.concat_arrays([normalized, _stems(normalized)]).dictionary_encode()
    term_codes = terms.indices.to_numpy().reshape(2, -1)[:, words.codes]
    pairs = np.sort(words.owners * len(terms) + term_codes, axis=None)
    text_indices, codes = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(terms))
    return to_list_array(
        terms.dictionary.take(codes), np.bincount(text_indices, minlength=len(texts))
    )


def _lexicon_features(
    words: Words, weights: np.ndarray, n_words: np.ndarray
) -> list[np.ndarray]:
    """Compute each text's top two word weights, the sum of all its squared weights, and that sum over its word count."""
    hits = np.flatnonzero((weights > 0)[words.codes])
    text_indices, hit_weights = words.owners[hits], weights[words.codes[hits]]
    hit_weights = hit_weights[np.lexsort((-hit_weights, text_indices))]
    ranks = np.arange(len(hits)) - np.searchsorted(text_indices, text_indices)
    top, runner_up = (
        np.bincount(text_indices, hit_weights * (ranks == rank), len(n_words))
        for rank in (0, 1)
    )
    sum_squares = np.bincount(text_indices, hit_weights**2, len(n_words))
    return [top, runner_up, sum_squares, sum_squares / n_words]


def _insult_pronoun_proximity(
    words: Words, insult_mask: np.ndarray, pronoun_mask: np.ndarray
) -> np.ndarray:
    """Compute each text's inverse minimum word distance between an insult and a pronoun, or 0 if it has no such pair."""
    positions = np.flatnonzero((insult_mask | pronoun_mask)[words.codes])
    text_indices = words.owners[positions]
    is_pronoun = pronoun_mask[words.codes[positions]]
    is_pair = (text_indices[1:] == text_indices[:-1]) & (
        is_pronoun[1:] != is_pronoun[:-1]
    )
    proximity = np.zeros(words.text_count)
    np.maximum.at(proximity, text_indices[1:][is_pair], 1 / np.diff(positions)[is_pair])
    return proximity


def dense_features(texts: pa.Array, lexicons: Lexicons) -> np.ndarray:
    """Build a feature matrix with one row per text and columns in FEATURE_NAMES order."""
    words = split_words(texts)
    vocab, (terms, is_obfuscated) = words.spellings, _deobfuscate(words.spellings)
    n_words = np.maximum(np.bincount(words.owners, minlength=len(texts)), 1)
    in_lexicon = _to_numpy_mask(pc.is_in(terms, lexicons.given))
    is_pronoun = _to_numpy_mask(pc.is_in(terms, pa.array(SECOND_PERSON)))
    weights = lexicons.weigh(terms)
    lexicon_hits = words.totals(in_lexicon)
    lengths = pc.utf8_length(vocab).to_numpy()
    style_features = (
        _to_numpy_mask(pc.utf8_is_upper(vocab)) & (lengths > 2),
        lengths - pc.utf8_length(terms).to_numpy(),
        pc.count_substring(vocab, "!").to_numpy(),
        _to_numpy_mask(is_obfuscated),
    )
    columns = [np.log(n_words), lexicon_hits, lexicon_hits / n_words]
    columns += _lexicon_features(words, weights, n_words) + _lexicon_features(
        words, lexicons.weigh(_stems(terms)), n_words
    )
    columns += [
        words.totals(is_pronoun) / n_words,
        _insult_pronoun_proximity(
            words, in_lexicon | (weights >= INSULT_WEIGHT), is_pronoun
        ),
    ]
    return np.column_stack(
        columns + [words.totals(feature) / n_words for feature in style_features]
    )


def _term_weight(n_toxic: Column, n_docs: Column, base_rate: float) -> Column:
    """Score a term from 0 to 1 by how far the toxic rate of its documents exceeds the base rate.

    The rate is estimated conservatively as the lower bound of its Wilson score interval (z = 2).
    """
    lower_bound = (
        n_toxic
        + 2
        - 2 * F.sqrt(n_toxic * (n_docs - n_toxic) / F.greatest(n_docs, F.lit(1)) + 1)
    ) / (n_docs + 4)
    return F.when(
        (n_toxic > 1) & (lower_bound > base_rate),
        (lower_bound - base_rate) / (1 - base_rate),
    ).otherwise(0.0)


def _learn_lexicons(sample: DataFrame, predefined: Sequence[str]) -> list[Lexicons]:
    """Return the out-of-fold lexicons for each fold, followed by the lexicons learned from all folds."""
    n_docs, n_toxic = sample.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    base_rate = (n_toxic + 1) / (n_docs + 2)
    doc_terms = sample.select(
        "fold",
        "label",
        F.explode(apply_arrow_udf(_terms, F.col("text"), "array<string>")).alias(
            "term"
        ),
    )
    train_masks = [F.col("fold") != fold for fold in range(NUM_FOLDS + 1)]
    weights = (
        _term_weight(
            F.count_if(mask & (F.col("label") == 1)), F.count_if(mask), base_rate
        )
        for mask in train_masks
    )
    weighted_terms = (
        doc_terms.groupBy("term")
        .agg(F.array(*weights).alias("weights"))
        .filter(F.array_max("weights") > 0)
    )
    term_table = weighted_terms.toArrow()
    weights_by_fold = (
        pc.list_flatten(term_table["weights"]).to_numpy().reshape(-1, NUM_FOLDS + 1).T
    )
    predefined_words, _ = _deobfuscate(pa.array(predefined, pa.string()))
    return [
        Lexicons(predefined_words, term_table["term"].combine_chunks(), fold_weights)
        for fold_weights in weights_by_fold
    ]


def _features_by_fold(rows: pa.StructArray, lexicons: list[Lexicons]) -> pa.Array:
    features = np.zeros((len(rows), len(FEATURE_NAMES)))
    folds = rows.field("fold").to_numpy()
    for fold in np.unique(folds):
        features[folds == fold] = dense_features(
            rows.field("text").filter(folds == fold), lexicons[fold]
        )
    return to_list_array(features.ravel(), [len(FEATURE_NAMES)] * len(rows))


class ToxicityModel(NamedTuple):
    """A trained toxicity model: the lexicons and a calibrated tree classifier."""

    lexicons: Lexicons
    classifier: CalibratedTrees

    def score(self, text: Column) -> Column:
        """Predict the probability that a text is toxic."""
        return apply_arrow_udf(
            lambda texts: pa.array(
                self.classifier.probabilities(dense_features(texts, self.lexicons))
            ),
            text,
            "double",
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    lexicon: Sequence[str] = INSULTS,
    max_rows: int = 16_000,
    max_bytes: int = 64_000_000,
    rounds: int = 40,
    depth: int = 3,
) -> ToxicityModel:
    """Train a model on the documents labelled 1 (toxic) or 0 in `labels`, joined on `doc_id`.

    The sample is capped at `max_rows` documents and `max_bytes` of text; see `labelled_sample` for edge cases. Term
    counts and features are computed in Spark. The dense features and all weighted terms are collected to the driver,
    bounded by the sample size. Features use out-of-fold lexicons to prevent target leakage, so they behave in training
    as they will on unseen text. The model scores every text 0 if the sample has no toxic documents, and 1 if it has
    only toxic documents.
    """
    sampled_docs = labelled_sample(docs, labels, label, max_rows, max_bytes)
    sample = materialize(
        sampled_docs.withColumn("fold", F.pmod("draw", F.lit(NUM_FOLDS))), "sample"
    )
    lexicons = _learn_lexicons(sample, lexicon)
    features = apply_arrow_udf(
        partial(_features_by_fold, lexicons=lexicons),
        F.struct("text", "fold"),
        "array<double>",
    )
    table = (
        sample.select("draw", "fold", "label", features.alias("features"))
        .toArrow()
        .sort_by("draw")
    )
    matrix = (
        pc.list_flatten(table["features"]).to_numpy().reshape(-1, len(FEATURE_NAMES))
    )
    classifier, _ = fit_calibrated(
        matrix, table["label"].to_numpy(), table["fold"].to_numpy(), rounds, depth
    )
    return ToxicityModel(lexicons[-1], classifier)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the document is toxic, based only on its full text.

    Null and empty texts are scored as an all-zero feature vector. Identical texts get identical scores.
    """
    return with_struct_fields(
        docs, F.struct(model.score(text_or_empty()).alias("score"))
    )
