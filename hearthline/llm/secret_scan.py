"""Detect and mask credentials, using a random forest to filter out the false positives of a broad regex.

The forest scores a candidate on its length, character class transitions, dictionary word coverage, document path and
surrounding words. It is trained on labelled findings with Spark ML, and its trees are then compiled into one SQL
expression. A scan is therefore a single projection of built-in functions, with no Python UDFs and no shuffle.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.llm.dictionary import Dictionary
from hearthline.llm.frames import bind_once, text_or_empty, with_struct_fields
from hearthline.sources.scratch import materialize

# Keywords that indicate a password, any credential, a non-secret identifier or a placeholder.
PASSWORD_WORDS = "password|passwd|passphrase|passcode|pwd"
SECRET_WORDS = (
    f"{PASSWORD_WORDS}|secret|token|key|apikey|credential|credentials|auth|bearer"
)
IDENTIFIER_WORDS = "commit|revision|sha|md5|hash|digest|checksum|etag|uuid|integrity|public|version|(?<![a-z])id"
PLACEHOLDER_WORDS = "example|sample|dummy|fake|placeholder|mock"

# Path patterns for files likely to contain real credentials, and for files likely to contain false positives.
SETTINGS_PATHS = (
    r"\.env|config|settings|secret|credential|deploy|\.pem|\.ya?ml|\.properties"
)
HARMLESS_PATHS = r"test|spec|fixture|example|sample|docs?/|readme|lock"

# Documented prefixes of well-known key formats.
VENDOR_PREFIXES = "AKIA|ASIA|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|eyJ|-----BEGIN"


def _name_part_pattern(keywords: str) -> str:
    """Build a regex matching any keyword as a whole identifier part: `key` in `api_key` and `apiKey`, not `Turkey`."""
    return rf"(?:(?:(?<![A-Za-z])(?:{keywords})|{keywords.title()})(?![a-z])|(?<![A-Z])(?:{keywords.upper()})(?![A-Z]))"


# A candidate is a private key block, a value assigned to a credential-like name, a password in prose, a password in
# a URL, or a long token that is not a plain word.
_ASSIGNMENT = r"""[=:][ \t]{0,2}["']?"""
_VALUE = r"""(?!=)[^\s"'`,;&]{5,}[^\s"'`,;&.:)]"""
_PRIVATE_KEY_BLOCK = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s\\]++-----END [A-Z ]{0,20}PRIVATE KEY-----"
_ASSIGNED_SECRET = rf"""(?<={_ASSIGNMENT})(?<={_name_part_pattern(SECRET_WORDS)}\w{{0,12}}["']?[ \t]{{0,2}}{_ASSIGNMENT}){_VALUE}"""
_PROSE_PASSWORD = rf"""(?<=is ["']?)(?<=(?i:{PASSWORD_WORDS}) is ["']?){_VALUE}"""
_URL_PASSWORD = r"(?<=:)(?<=://[\w.-]{1,32}:)[^\s:@/]{4,}+(?=@)"
_LONG_TOKEN = r"(?<![_+/-])(?=[\w+/-]{16})(?=.[a-z_+/-]*+[A-Z0-9])[\w+/-]++(?:\.[\w-]{16,}+){0,2}={0,2}"
CANDIDATE_PATTERN = rf"(?<![A-Za-z0-9])(?:{_PRIVATE_KEY_BLOCK}|{_ASSIGNED_SECRET}|{_PROSE_PASSWORD}|{_URL_PASSWORD}|{_LONG_TOKEN})"

CONTEXT_CHARACTERS = 40
MASK = "[SECRET]"


def _extract_features(
    value: Column, before: Column, after: Column, path: Column, dictionary: Dictionary
) -> Column:
    """Return the struct of numeric features for one candidate."""

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    def char_fraction(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(value, pattern, "")) / length

    def follows_keyword(keywords: str) -> Column:
        return before.rlike(
            rf"(?:{_name_part_pattern(keywords)}\w*(?: is)?[^\w\n.,(]+|://[\w.-]+:)\z"
        )

    def build_features(dictionary_matches: Column) -> Column:
        features = {
            "length": length,
            "transitions": (
                count_matches("[A-Z]?[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+") - 1
            )
            / length,
            "doublings": count_matches(r"(.)(?=\1)") / length,
            "digits": char_fraction("[0-9]+"),
            "capitals": char_fraction("[A-Z]+"),
            "signs": char_fraction("[^a-zA-Z0-9]+"),
            "dictionary_coverage": F.aggregate(
                dictionary_matches["letters"], F.lit(0), lambda acc, x: acc + x
            )
            / length,
            "dictionary_words": F.aggregate(
                dictionary_matches["words"], F.lit(0), lambda acc, x: acc + x
            ),
            "vendor_prefix": value.rlike(f"^(?:{VENDOR_PREFIXES})"),
            "code_like": value.rlike(
                r"[<\[({]|^(?=.*[._])[A-Za-z_.]++[0-9]{0,3}[A-Za-z_.]*+=?\z"
            ),
            "names_a_secret": value.rlike(f"(?i){SECRET_WORDS}"),
            "settings_path": path.rlike(f"(?i){SETTINGS_PATHS}"),
            "harmless_path": path.rlike(f"(?i){HARMLESS_PATHS}"),
            "after_password_word": follows_keyword(PASSWORD_WORDS),
            "after_secret_word": follows_keyword(SECRET_WORDS),
            "after_identifier_word": before.rlike(
                rf"(?i)(?:{IDENTIFIER_WORDS})(?:\d+|_\w+)?\W+\z"
            ),
            "near_illustration_word": F.concat_ws(" ", before, value, after).rlike(
                f"(?i){PLACEHOLDER_WORDS}"
            ),
        }
        return F.struct(
            *(feature.cast("double").alias(name) for name, feature in features.items())
        )

    length = F.greatest(F.length(value), F.lit(1))
    return bind_once(dictionary.readings(value), build_features)


def _tree_sql(lines: Iterator[str], feature_names: list[str]) -> str:
    """Compile a subtree to a SQL expression over the struct `f`, from its splits and leaves in depth-first order."""
    line = next(lines)
    if split := re.search(r"feature (\d+) <= (\S+)\)", line):
        return f"IF(f.{feature_names[int(split[1])]} <= {split[2]}D, {_tree_sql(lines, feature_names)}, {_tree_sql(lines, feature_names)})"
    return f"{line.removeprefix('Predict: ')}D"


class SecretForest(NamedTuple):
    """A fitted random forest as a SQL expression. It is plain text, so it can be stored and reviewed."""

    sql: str
    dictionary: Dictionary = Dictionary()

    @classmethod
    def from_model(
        cls, model: RandomForestRegressionModel, feature_names: list[str]
    ) -> "SecretForest":
        """Compile the model to a SQL expression over `feature_names` that averages its trees' predictions."""
        tree_lines = (
            re.findall(r"If \(.*|Predict: .*", tree.toDebugString)
            for tree in model.trees
        )
        tree_exprs = [_tree_sql(iter(lines), feature_names) for lines in tree_lines]
        return cls(f"({' + '.join(tree_exprs)}) / {len(tree_exprs)}")

    def score(self, features: Column) -> Column:
        """Return the probability that a candidate is a secret, given its feature struct."""
        return F.call_function(
            "transform", F.array(features), F.expr(f"f -> {self.sql}")
        )[0]


def train_secret_forest(
    findings: DataFrame,
    dictionary: Dictionary,
    max_rows: int = 50_000,
    num_trees: int = 24,
    max_depth: int = 9,
    seed: int = 0,
) -> SecretForest:
    """Train a random forest on at most `max_rows` distinct labelled findings (value, before, after, path, is_secret).

    `before` and `after` are the context on either side of the value. Null strings are treated as empty, and unlabelled
    findings are ignored. With no labelled findings, no candidate can be ruled out, so all of them score 1.
    """
    text_cols = [
        text_or_empty(name).alias(name) for name in ("value", "before", "after", "path")
    ]
    labelled = (
        findings.select(*text_cols, F.col("is_secret").cast("double"))
        .dropna()
        .distinct()
    )
    sample = labelled.orderBy(F.xxhash64(*labelled.columns)).limit(max_rows)
    context_cols = F.right("before", F.lit(CONTEXT_CHARACTERS)), F.left(
        "after", F.lit(CONTEXT_CHARACTERS)
    )
    features_df = sample.select(
        _extract_features(
            F.col("value"), *context_cols, F.col("path"), dictionary
        ).alias("f"),
        "is_secret",
    )
    training_df = materialize(features_df.select("f.*", "is_secret"), "findings")
    if training_df.isEmpty():
        return SecretForest("1D")
    feature_names = training_df.columns[:-1]
    # With binary labels, variance-based splits are equivalent to Gini splits, and leaf values are probabilities.
    regressor = RandomForestRegressor(
        labelCol="is_secret",
        numTrees=num_trees,
        maxDepth=max_depth,
        minInstancesPerNode=2,
        seed=seed,
    )
    model = regressor.fit(
        VectorAssembler(inputCols=feature_names, outputCol="features").transform(
            training_df
        )
    )
    return SecretForest.from_model(model, feature_names)._replace(dictionary=dictionary)


def _prefix_sums(numbers: Column) -> Column:
    """Compute the prefix sums of a non-empty array in O(log n) passes."""
    strides = F.transform(
        F.sequence(F.lit(0), F.floor(F.log2(F.size(numbers)))),
        lambda exponent: F.pow(2, exponent).cast("int"),
    )
    return F.aggregate(
        strides,
        numbers,
        lambda sums, stride: F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        ),
    )


def _score_and_mask(
    candidates: Column,
    gaps: Column,
    path: Column,
    forest: SecretForest,
    threshold: float,
) -> Column:
    """Score a text's candidates and mask its secrets. `gaps` holds the text before, between and after the candidates."""

    def score_candidates(end_offsets: Column) -> Column:
        def score_candidate(value: Column, i: Column) -> Column:
            before = F.substring(
                F.get(gaps, i), -CONTEXT_CHARACTERS, CONTEXT_CHARACTERS
            )
            after = F.substring(F.get(gaps, i + 1), 1, CONTEXT_CHARACTERS)
            end = F.get(end_offsets, i)
            score = forest.score(
                _extract_features(value, before, after, path, forest.dictionary)
            )
            return F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                score.alias("score"),
            )

        return F.transform(candidates, score_candidate)

    def build_result(spans: Column) -> Column:
        replacements = F.zip_with(
            candidates,
            spans,
            lambda value, span: F.when(span["score"] >= threshold, MASK).otherwise(
                value
            ),
        )
        masked = F.array_join(
            F.zip_with(
                gaps, replacements, lambda gap, value: F.concat_ws("", gap, value)
            ),
            "",
        )
        return _result_struct(
            F.size(spans),
            F.filter(spans, lambda span: span["score"] >= threshold),
            masked,
        )

    segment_lengths = F.transform(
        candidates, lambda value, i: F.length(F.get(gaps, i)) + F.length(value)
    )
    return bind_once(
        bind_once(bind_once(segment_lengths, _prefix_sums), score_candidates),
        build_result,
    )


def _result_struct(n_candidates: Column, secrets: Column, masked: Column) -> Column:
    return F.struct(
        n_candidates.alias("n_candidates"),
        secrets.alias("secrets"),
        masked.alias("masked"),
    )


def _scan(forest: SecretForest, path: str | None, threshold: float) -> Column:
    text = text_or_empty()
    source_path = text_or_empty(path) if path else F.lit("")
    no_match_result = _result_struct(
        F.lit(0),
        F.array().cast("array<struct<start int, end int, score double>>"),
        text,
    )

    def process_candidates(candidates: Column) -> Column:
        result = bind_once(
            F.split(text, CANDIDATE_PATTERN),
            lambda gaps: _score_and_mask(
                candidates, gaps, source_path, forest, threshold
            ),
        )
        return F.when(F.size(candidates) > 0, result).otherwise(no_match_result)

    return bind_once(
        F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0), process_candidates
    )


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add `n_candidates`, `secrets` (start, end, score) and `masked`, the text with each secret replaced by MASK.

    A secret is a candidate that scores at least `threshold`. Offsets are zero-based, in code points, and ends are
    exclusive. `path` names the column holding the document's source path; a null path is treated as empty.
    Null and empty texts have no candidates and an empty masked text. Each row is scored independently.
    """
    return with_struct_fields(docs, _scan(forest, path, threshold))


def mask_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Mask the secrets in `text`, preserving all rows and columns. Null texts stay null."""
    masked = F.when(F.isnotnull("text"), _scan(forest, path, threshold)["masked"])
    return with_struct_fields(docs, F.struct(masked.alias("text")))
