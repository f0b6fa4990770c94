"""I-Match fingerprints (Chowdhury et al., 2002) with randomized lexicons (Kolcz et al., 2004), using Spark built-ins.

The lexicon contains the terms whose inverse document frequency (IDF) falls within a range that excludes stop words and
typos. A document's distinct lexicon terms are sorted and hashed, once for the whole lexicon and once for each of many
random subsets. An edit affects only the hashes of subsets that contain a changed term. The subsets are disjoint and
shrink geometrically, so a document of any length has some subsets with only a few terms, which tolerate large edits.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.llm.frames import bind_once, row_hash, text_or_empty, unused_name
from hearthline.operators.joins import salted_join
from hearthline.operators.rows import with_columns_once
from hearthline.sources.scratch import materialize

# The first subset holds about a ninth of the lexicon, and that fraction halves every SUBSETS_PER_HALVING subsets.
SUBSETS = 64
SUBSETS_PER_HALVING = 6

# A lexicon of up to this many terms, at about ten bytes each, is sent to every task. A larger one is joined.
MAX_SHARED_TERMS = 2_000_000
TERMS_PER_BUCKET = 8


class Lexicon(NamedTuple):
    """Lexicon term hashes, one per row, plus a single-row hash table of them if the lexicon is small enough."""

    terms: DataFrame
    table: DataFrame | None


def _terms(text: Column) -> Column:
    """Return the 64-bit hashes of a text's distinct terms (lowercased runs of letters and digits)."""
    tokens = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.array_distinct(F.transform(tokens, lambda term: F.xxhash64(term)))


def build_lexicon(
    docs: DataFrame,
    min_idf: float = math.log(5),
    max_idf: float = math.log(10_000),
    max_shared_terms: int = MAX_SHARED_TERMS,
) -> Lexicon:
    """Build a lexicon of the terms whose IDF over all rows, ln(documents / documents with the term), is in range.

    By default a term must occur in at most 1 in 5 documents and at least 1 in 10,000. Duplicate rows are each counted,
    and null texts count as documents with no terms. `max_shared_terms` affects the query plan, never the fingerprints.
    """
    idf = F.log(F.lit(docs.count()) / F.col("count"))
    doc_freqs = (
        docs.select(F.explode(_terms(text_or_empty())).alias("term"))
        .groupBy("term")
        .count()
    )
    terms = materialize(
        doc_freqs.filter(idf.between(min_idf, max_idf)).select("term"), "lexicon"
    )
    if (num_terms := terms.count()) > max_shared_terms:
        return Lexicon(terms, None)
    num_buckets = num_terms // TERMS_PER_BUCKET + 1
    bucketed_terms = terms.withColumn("id", F.pmod("term", F.lit(num_buckets)))
    with_all_buckets = bucketed_terms.unionByName(
        docs.sparkSession.range(num_buckets), allowMissingColumns=True
    )
    terms_by_bucket = with_all_buckets.groupBy("id").agg(
        F.collect_list("term").alias("terms")
    )
    table = terms_by_bucket.agg(
        F.sort_array(F.collect_list(F.struct("id", "terms")))["terms"].alias("buckets")
    )
    return Lexicon(terms, materialize(table, "lexicon"))


def _subset_index(term: Column) -> Column:
    """Return a term's subset index. It decreases as the hash increases, so sorted terms are grouped by subset."""
    scaled_hash = F.greatest(term / 2.0**64 + 0.5, F.lit(2.0**-64))
    return F.least(
        F.floor(-F.log2(scaled_hash) * SUBSETS_PER_HALVING), F.lit(SUBSETS - 1)
    )


def _hash_sorted_terms(terms: Column) -> Column:
    """Compute the fingerprint of a sorted array of terms."""

    def hash_runs(starts: Column) -> Column:
        def format_entry(start: Column, run_index: Column) -> Column:
            subset_terms = F.slice(
                terms,
                start,
                F.coalesce(F.get(starts, run_index + 1), F.size(terms) + 1) - start,
            )
            return F.concat(
                F.lpad(F.hex(_subset_index(F.get(terms, start - 1))), 2, "0"),
                F.substring(hash_to_hex(subset_terms), 1, 8),
            )

        return F.transform(starts, format_entry)

    def hash_to_hex(values: Column) -> Column:
        return F.lpad(F.hex(F.xxhash64(values)), 16, "0")

    def find_run_starts(subsets: Column) -> Column:
        return F.transform(
            F.array_distinct(subsets),
            lambda subset: F.array_position(subsets, subset).cast("int"),
        )

    entries = bind_once(
        bind_once(F.transform(terms, _subset_index), find_run_starts), hash_runs
    )
    return F.lower(F.concat_ws("-", hash_to_hex(terms), F.reverse(entries)))


def _fingerprint(terms: Column, lexicon_terms: Column) -> Column:
    selected_terms = bind_once(
        lexicon_terms,
        lambda matched: F.when(F.size(matched) > 0, matched).otherwise(terms),
    )
    return bind_once(F.sort_array(selected_terms), _hash_sorted_terms)


def _fingerprint_by_lookup(
    docs: DataFrame, table: DataFrame, text: Column, name: str
) -> DataFrame:
    text_col = unused_name(docs, f"{name.lower()}_text")
    lexicon_col = unused_name(docs, f"{name.lower()}_lexicon")

    def compute_fingerprint(buckets: Column) -> Column:
        def is_in_lexicon(term: Column) -> Column:
            return F.array_contains(
                F.get(buckets, F.pmod(term, F.size(buckets)).cast("int")), term
            )

        return bind_once(
            _terms(F.col(text_col)),
            lambda terms: _fingerprint(terms, F.filter(terms, is_in_lexicon)),
        )

    # The table gets its own projection and is referenced once, so Spark reads it in place without copying it per row.
    # All expensive work happens in that projection, which is pruned from plans that do not use the fingerprint.
    with_lexicon = with_columns_once(docs, **{text_col: text}).withColumn(
        lexicon_col, table.scalar()
    )
    return with_lexicon.withColumn(
        name, bind_once(F.col(lexicon_col), compute_fingerprint)
    ).drop(text_col, lexicon_col)


def _fingerprint_by_join(
    docs: DataFrame, lexicon_terms: DataFrame, text: Column, name: str
) -> DataFrame:
    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    terms_col = unused_name(docs, f"{name.lower()}_terms")
    doc_terms = (
        docs.select(digest, _terms(text).alias("terms"))
        .distinct()
        .select("digest", F.explode("terms").alias("term"))
    )
    matched_terms = salted_join(
        doc_terms, lexicon_terms, ["term"], "digest", "left_semi"
    )
    terms_by_digest = matched_terms.groupBy("digest").agg(
        F.collect_list("term").alias(terms_col)
    )
    keyed_docs = docs.select(
        digest, F.struct("*").alias("row"), row_hash(docs).alias("spread")
    )
    joined = salted_join(keyed_docs, terms_by_digest, ["digest"], "spread").select(
        "row.*", terms_col
    )
    return joined.withColumn(name, _fingerprint(_terms(text), F.col(terms_col))).drop(
        terms_col
    )


def with_fingerprints(
    docs: DataFrame, lexicon: Lexicon, text: str = "text", name: str = "fingerprint"
) -> DataFrame:
    """Add a column with the fingerprint of the full text, which depends only on that text and the lexicon.

    The format is `<hash>-<subset><hash>-...` in hexadecimal: the classic I-Match signature, followed by one entry per
    subset that contains any of the text's terms. A text with no lexicon terms falls back to hashing all its terms, so
    such texts do not all collide. Null and empty texts share one fingerprint. No shuffle is needed when `lexicon.table`
    is available.
    """
    if lexicon.table is None:
        return _fingerprint_by_join(docs, lexicon.terms, text_or_empty(text), name)
    return _fingerprint_by_lookup(docs, lexicon.table, text_or_empty(text), name)


def likeness(left: Column, right: Column) -> Column:
    """Return the fraction (0 to 1) of matching hashes across the lexicons in which either fingerprint has terms."""
    entries = [F.split(fingerprint, "-") for fingerprint in (left, right)]
    subsets = [
        F.transform(parts, lambda entry, i: F.when(i > 0, F.substring(entry, 1, 2)))
        for parts in entries
    ]
    return F.size(F.array_intersect(*entries)) / F.size(F.array_union(*subsets))
