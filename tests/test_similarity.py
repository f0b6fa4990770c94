"""Fuzzy matching finds similar strings with few shuffled rows per input. All street names are synthetic."""

from itertools import combinations
from random import Random

from pyspark.sql import functions as F

from hearthline.operators import similarity
from tests.one_by_one import edit_distance
from tests.support import random_text, shuffled, values


def _find_similar_pairs(spark, rows: list[tuple[str, str]]) -> list[tuple]:
    pairs_df = similarity.find_similar_pairs(
        spark.createDataFrame(rows, ["town", "street"]), ["town"], "street"
    )
    return values(
        pairs_df.withColumns({side: F.col(f"{side}.street") for side in "ab"}),
        "town",
        "a",
        "b",
        "distance",
    )


def test_large_block_has_bounded_shuffle_volume(spark):
    streets = [
        "elm street",
        "elms street",
        *(f"{random_text(number, 9)} street" for number in range(1_000)),
    ]
    shuffle_stats = shuffled(
        spark, lambda: _find_similar_pairs(spark, [("x", street) for street in streets])
    )
    assert shuffle_stats.result == [("x", "elm street", "elms street", 1)]
    assert shuffle_stats.rows < 5 * len(streets)


def test_each_similar_pair_is_returned_once_for_any_block_size(spark, monkeypatch):
    monkeypatch.setattr(similarity, "CROWDED_BLOCK", 40)
    rng = Random(2)

    def generate_texts(count: int, suffix: str = "") -> list[str]:
        return sorted(
            {
                "".join(rng.choices("abcdé🏠", k=rng.randrange(7))) + suffix
                for _ in range(count)
            }
        )

    blocks = {
        "small": generate_texts(30),
        "varied": generate_texts(150),
        "alike": generate_texts(400, " street"),
    }
    all_pairs = [
        (town, a, b, edit_distance(a, b))
        for town, texts in blocks.items()
        for a, b in combinations(texts, 2)
    ]
    actual = _find_similar_pairs(
        spark, [(town, text) for town, texts in blocks.items() for text in texts]
    )
    assert actual == sorted(pair for pair in all_pairs if pair[3] <= 2)
