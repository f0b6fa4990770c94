"""Match many terms against many texts using equi-joins instead of a cross join."""

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.functions.text import matches_search
from hearthline.operators.joins import approx_semi_join, salted_join
from hearthline.sources.scratch import materialize

ANCHOR_LENGTH = 8

_NON_ASCII = 128
_NON_ASCII_CLASS = r"\x{80}-\x{D7FF}\x{E000}-\x{10FFFF}"


def _character_class(codes: list[int]) -> str:
    return (
        "["
        + "".join(
            _NON_ASCII_CLASS if code == _NON_ASCII else f"\\x{code:02x}"
            for code in sorted(codes)
        )
        + "]"
    )


def _build_term_patterns(terms_df: DataFrame) -> list[tuple[str, list[int]]]:
    """Build (regex, term lengths) pairs whose regexes match wherever a term could start.

    Each regex has one character class per position of the term prefixes. Regardless of the number of terms,
    there are at most ANCHOR_LENGTH regexes with up to 129 alternatives per position.
    """
    prefix = F.substring("term", 1, ANCHOR_LENGTH)
    prefix_chars_df = terms_df.select(
        F.length(prefix).alias("width"),
        F.length("term").alias("length"),
        F.posexplode(F.split(prefix, "")).alias("place", "character"),
    )
    summary_df = prefix_chars_df.groupBy("width", "place").agg(
        F.collect_set(F.least(F.ascii("character"), F.lit(_NON_ASCII))).alias("codes"),
        F.collect_set("length").alias("lengths"),
    )
    patterns = []
    for width, rows in groupby(sorted(summary_df.collect()), key=lambda row: row.width):
        positions = list(rows)
        prefix_regex = "".join(
            _character_class(position.codes) for position in positions
        )
        patterns.append(
            (
                f"(?s)(?=({prefix_regex}.{{0,{max(positions[0].lengths) - width}}}))",
                positions[0].lengths,
            )
        )
    return patterns


def _candidate_substrings(text: Column, pattern: str, lengths: list[int]) -> Column:
    """Return all substrings of the given lengths that start at a match of the pattern."""
    matches = F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), 1))
    return F.flatten(
        F.transform(
            matches,
            lambda match: F.transform(F.lit(lengths), lambda size: F.left(match, size)),
        )
    )


def find_candidate_mentions(
    df: DataFrame, text: Column, terms_df: DataFrame
) -> DataFrame:
    """Return one `term` row for each text and each term it contains, with rare false positives.

    Each text is scanned in full for candidate substrings, which are immediately filtered against the
    materialized terms.
    """
    candidates = [
        _candidate_substrings(text, pattern, lengths)
        for pattern, lengths in _build_term_patterns(terms_df)
    ]
    if not candidates:
        return terms_df.select("term")
    return approx_semi_join(
        df.select(
            F.explode_outer(F.array_distinct(F.concat(*candidates))).alias("term")
        ),
        terms_df,
        "term",
    )


def count_mentions(df: DataFrame, text: Column, terms_df: DataFrame) -> DataFrame:
    """Add `mentions` to each term: the number of rows whose text contains it as a literal substring.

    The `term` values must be distinct and non-empty. Mentions are aggregated before the join, so both sides have
    one row per join key and neither has to fit in memory.
    """
    terms_df = materialize(terms_df, "terms")
    counts_df = (
        find_candidate_mentions(df, text, terms_df)
        .groupBy("term")
        .agg(F.count("*").alias("mentions"))
    )
    return terms_df.join(counts_df, "term", "left").fillna({"mentions": 0})


def matching_terms(values_df: DataFrame, terms_df: DataFrame) -> DataFrame:
    """Return the (value, term) pairs where a short `value`, such as a town name, matches a search `term`.

    Both inputs must be distinct. A match must contain the term's longest wildcard-free substring, so values are
    indexed by substring and only pairs that join on that index are tested. A wildcard-only term joins to every
    value, so resolve such terms by value length instead.
    """
    literals = F.transform(
        F.split(F.lower("term"), "[%_]"),
        lambda text: F.struct(F.length(text), text.alias("text")),
    )
    anchors_df = terms_df.select(
        "term",
        F.substring(F.array_max(literals)["text"], 1, ANCHOR_LENGTH).alias("anchor"),
    )
    lowercased = F.lower("value")
    substrings = F.transform(
        F.sequence(F.lit(1), F.length(lowercased) + 1),
        lambda start: F.transform(
            F.lit(list(range(ANCHOR_LENGTH + 1))),
            lambda size: F.substr(lowercased, start, size),
        ),
    )
    index_df = values_df.select(
        "value", F.explode(F.array_distinct(F.flatten(substrings))).alias("anchor")
    )
    candidates_df = salted_join(
        index_df, anchors_df, ["anchor"], spread_by="value", how="inner"
    )
    return candidates_df.filter(matches_search(F.col("value"), F.col("term"))).select(
        "value", "term"
    )
