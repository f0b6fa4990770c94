import math
import re
from collections import Counter
from functools import reduce
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hearthline.llm.fingerprints import (
    SUBSETS,
    SUBSETS_PER_HALVING,
    build_lexicon,
    likeness,
    with_fingerprints,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_random_text,
    sort_null_safe,
    with_conflicting_columns,
)
from tests.support import values


def _spark_hash_hex(terms: list[int]) -> str:
    """Return Spark's xxhash64 of an array of longs as a hex string."""
    return f"{reduce(lambda seed, term: xxh64_intdigest(term.to_bytes(8, 'little', signed=True), seed), terms, 42):016x}"


def _reference_fingerprints(
    texts: list[str], min_idf: float, max_idf: float
) -> list[str]:
    doc_terms = [
        {
            (xxh64_intdigest(term.encode(), 42) + 2**63) % 2**64 - 2**63
            for term in re.findall(r"\w+", text.lower())
        }
        for text in texts
    ]
    doc_freqs = Counter(term for terms in doc_terms for term in terms)
    fingerprints = []
    for terms in doc_terms:
        selected_terms = sorted(
            {
                term
                for term in terms
                if min_idf <= math.log(len(texts) / doc_freqs[term]) <= max_idf
            }
            or terms
        )
        subsets = {}
        for term in selected_terms:
            subset = min(
                math.floor(-math.log2(term / 2**64 + 0.5) * SUBSETS_PER_HALVING),
                SUBSETS - 1,
            )
            subsets.setdefault(subset, []).append(term)
        entries = (
            f"{subset:02x}{_spark_hash_hex(subset_terms)[:8]}"
            for subset, subset_terms in sorted(subsets.items())
        )
        fingerprints.append("-".join([_spark_hash_hex(selected_terms), *entries]))
    return fingerprints


@pytest.mark.parametrize(
    "max_shared_terms", [10**6, 0], ids=["shared lexicon", "joined lexicon"]
)
def test_fingerprints_match_brute_force(spark, large_table_plans, max_shared_terms):
    rng = Random(6)
    texts = [
        generate_random_text(rng, rng.randrange(150)).title() + "." for _ in range(80)
    ] + ["", "unheardof", "ka, KA"]
    docs = documents(spark, texts)
    actual = values(
        with_fingerprints(docs, build_lexicon(docs, 1.0, 4.0, max_shared_terms)),
        "doc_id",
        "fingerprint",
    )
    assert actual == list(enumerate(_reference_fingerprints(texts, 1.0, 4.0)))


def test_similarity_decreases_with_edit_size(spark):
    rng = Random(7)
    texts = [generate_random_text(rng, 300) for _ in range(60)]
    words = texts[0].split()
    other_words = texts[1].split()
    edits = [
        words,
        [*reversed(words), "ka", "tyypo"],
        words[:-6],
        words[:200] + other_words[:100],
        other_words,
    ]
    lexicon = build_lexicon(documents(spark, texts))
    fingerprints = values(
        with_fingerprints(documents(spark, [*map(" ".join, edits)]), lexicon),
        "doc_id",
        "fingerprint",
    )
    similarity_cols = (
        likeness(F.lit(fingerprints[0][1]), F.lit(fingerprint))
        for _, fingerprint in fingerprints
    )
    identical, reordered, trimmed, rewritten, unrelated = (
        spark.range(1).select(*similarity_cols).first()
    )
    assert 1 == identical == reordered > trimmed > rewritten > unrelated >= 0


def test_similarity_is_fraction_of_lexicons_with_matching_hashes(spark):
    def parse_lexicon_hashes(fingerprint: str) -> dict[str, str]:
        full_hash, *entries = fingerprint.split("-")
        return {"whole": full_hash} | {entry[:2]: entry[2:] for entry in entries}

    words = generate_random_text(Random(8), 400).split()
    texts = [
        " ".join(words[start : start + size])
        for start in (0, 3, 50)
        for size in (0, 1, 30, 300)
    ]
    fingerprints = _reference_fingerprints(texts, 0, 9)
    pairs_df = spark.createDataFrame(
        list(product(fingerprints, repeat=2)), "a string, b string"
    )
    for *pair, actual in values(
        pairs_df.withColumn("likeness", likeness(F.col("a"), F.col("b"))),
        "a",
        "b",
        "likeness",
    ):
        left, right = map(parse_lexicon_hashes, pair)
        assert actual == sum(
            left.get(name) == right.get(name) for name in left | right
        ) / len(left | right)


@pytest.mark.parametrize(
    "max_shared_terms", [10**6, -1], ids=["shared lexicon", "joined lexicon"]
)
@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), []], ids=["odd rows", "no rows"]
)
def test_edge_case_fingerprints_match_only_for_equal_texts(
    spark, rows, max_shared_terms
):
    docs = with_conflicting_columns(documents(spark, rows))
    result_df = with_fingerprints(
        docs, build_lexicon(docs, max_shared_terms=max_shared_terms)
    )
    actual = values(result_df, "doc_id", "text", "lexicon", "fingerprint")
    assert result_df.columns == docs.columns
    assert sort_null_safe([row[:3] for row in actual]) == sort_null_safe(
        [(*row, "lexicon") for row in rows]
    )
    pairs = {((text or "").strip(), fingerprint) for _, text, _, fingerprint in actual}
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({fingerprint for _, fingerprint in pairs})
    )


def test_shared_lexicon_uses_subquery_without_python_udf_or_shuffle(spark):
    docs = spark.range(50).selectExpr("id AS doc_id", "concat('word', id % 9) AS text")
    plan = get_physical_plan(with_fingerprints(docs, build_lexicon(docs)))
    assert not re.search("Exchange|Python|Arrow|Pandas", plan)
    assert "array(Subquery" in plan
