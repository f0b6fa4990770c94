"""Test that the generic operators match naive implementations and distribute hot keys across tasks."""

import json
import math
from itertools import combinations
from random import Random
from string import ascii_letters, digits

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hearthline.functions.ordering import descending_int_key, nulls_last
from hearthline.operators import joins, paging, similarity, windows
from hearthline.operators.components import with_clusters
from hearthline.operators.joins import salted_join
from hearthline.operators.mentions import (
    count_mentions,
    find_candidate_mentions,
    matching_terms,
)
from hearthline.operators.ranges import (
    BLOCK_COLUMNS,
    block_widths,
    explode_range_blocks,
    explode_point_blocks,
    slots,
)
from hearthline.operators.rows import serialize_nested_columns, assign_surrogate_ids
from hearthline.operators.spatial import join_points_to_polygons
from tests.one_by_one import find_clusters, edit_distance
from tests.support import assert_same_rows, collect_rows, values


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a hot key on a third of the rows, some null keys, and ties and nulls in `tied`."""
    return spark.range(6_000, numPartitions=3).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 10 > 0 THEN string(id % 401) END AS key",
        "nullif(pmod(hash(id), 5), 0) AS tied",
    )


def _create_dataframe(spark, **columns: list):
    return spark.createDataFrame(pa.table(columns))


def _largest_task_share(df) -> float:
    task_counts_df = (
        df.withColumn("task", F.spark_partition_id())
        .filter("key = 'hot'")
        .groupBy("task")
        .count()
    )
    counts = values(task_counts_df, "count")
    return max(counts) / sum(counts)


@pytest.mark.parametrize("group", [["key"], []])
def test_sliced_windows_match_native_windows(skewed, large_table_plans, group):
    sort_keys = [*nulls_last("tied"), descending_int_key("id")]
    native_window = Window.partitionBy(*group).orderBy(
        F.asc_nulls_last("tied"), F.desc("id")
    )
    running_sums_df = windows.running_sums(
        skewed, group, sort_keys, position=F.lit(1), total=F.col("id")
    )
    expected_df = skewed.withColumns(
        {
            "position": F.row_number().over(native_window),
            "total": F.sum("id").over(native_window),
        }
    )
    assert_same_rows(collect_rows(running_sums_df), collect_rows(expected_df))

    lagged_df = windows.add_lag_column(skewed, group, sort_keys, "tied", "before")
    assert_same_rows(
        collect_rows(lagged_df),
        collect_rows(skewed.withColumn("before", F.lag("tied").over(native_window))),
    )


@pytest.mark.parametrize("size", [1, 50])
def test_rolling_windows_span_block_boundaries(skewed, size):
    native_window = Window.partitionBy("key").orderBy("id").rowsBetween(1 - size, 0)
    rolling_df = windows.add_rolling_aggregates(
        skewed, ["key"], ["id"], size, total=F.sum("tied")
    )
    assert_same_rows(
        collect_rows(rolling_df),
        collect_rows(skewed.withColumn("total", F.sum("tied").over(native_window))),
    )


def test_concat_text_preserves_order_across_slices(skewed):
    texts_df = skewed.withColumn(
        "text", F.when(F.isnotnull("key"), F.col("id").cast("string"))
    )
    text_by_key = dict(
        values(
            windows.concat_text_by_group(
                texts_df, ["key"], [descending_int_key("id")], "text", "-"
            ),
            "key",
            "text",
        )
    )
    assert text_by_key["hot"] == "-".join(map(str, reversed(range(0, 6_000, 3))))
    assert text_by_key[None] is None


def test_row_number_distributes_hot_key_across_tasks(skewed, large_table_plans):
    ranked_df = windows.add_row_number(skewed, ["key"], ["id"])
    assert _largest_task_share(ranked_df.filter("position > 0")) < 0.7


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(spark, skewed, large_table_plans, how):
    lookup_df = _create_dataframe(
        spark, key=["hot", "hot", "7", "unused", None], value=[1, 2, 3, 4, 5]
    )
    joined_df = salted_join(skewed, lookup_df, ["key"], spread_by="id", how=how)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(skewed.join(lookup_df, "key", how))
    )


def test_salted_join_distributes_hot_key_across_tasks(spark, skewed, large_table_plans):
    joined_df = salted_join(
        skewed,
        _create_dataframe(spark, key=["hot"], value=[1]),
        ["key"],
        spread_by="id",
    )
    assert _largest_task_share(joined_df) < 0.7


def test_salted_join_detects_hot_key_from_sample_and_evaluates_input_once(
    spark, skewed, large_table_plans, monkeypatch
):
    monkeypatch.setattr(joins, "SAMPLE_BYTES_PER_PARTITION", 100)
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(len(batch))
            yield batch

    joined_df = salted_join(
        skewed.mapInArrow(count_rows, skewed.schema),
        _create_dataframe(spark, key=["hot"]),
        ["key"],
        spread_by="id",
    )
    assert _largest_task_share(joined_df) < 0.7
    assert rows_evaluated.value == skewed.count()


def test_salted_join_matches_keys_of_different_integer_types(
    spark, skewed, large_table_plans
):
    lookup_df = _create_dataframe(spark, tied=[1, 2**40])
    assert (
        salted_join(skewed, lookup_df, ["tied"], spread_by="id", how="inner").count()
        == skewed.filter("tied = 1").count()
    )


@pytest.mark.parametrize(
    ("limit", "offset"), [(7, 0), (1_500, 3), (100, 5_950), (10, 9_000)]
)
def test_pagination_matches_slice_of_global_sort(skewed, monkeypatch, limit, offset):
    monkeypatch.setattr(paging, "MAX_TOP_ROWS", 2_000)
    sort_keys = [F.desc_nulls_first("key"), "id"]
    ranked_ids = list(
        enumerate((row["id"] for row in collect_rows(skewed.orderBy(*sort_keys))), 1)
    )
    page_df = paging.page(skewed, sort_keys, limit, offset)
    assert values(page_df, "position", "id") == ranked_ids[offset : offset + limit]
    assert page_df.dtypes[0] == ("position", "int")


def test_surrogate_ids_are_unique_and_independent_of_partitioning(spark, skewed):
    df = skewed.select(F.col("id").cast("string").alias("name"))
    ids = values(assign_surrogate_ids(df, skewed, "name"), "name", "id")
    assert ids == values(
        assign_surrogate_ids(df.repartition(7), skewed, "name"), "name", "id"
    )
    assert (
        len({row_id for _, row_id in ids}) == 6_000 <= min(row_id for _, row_id in ids)
    )


def test_connected_components_handle_long_chains_and_large_hubs(
    spark, large_table_plans
):
    ids = Random(1).sample(range(-500, 5_000), 1_500)
    random_chain = {
        row_id: {f"link{i}", f"link{i + 1}"} for i, row_id in enumerate(ids[:400])
    }
    sorted_chain = {
        row_id: {f"step{i}", f"step{i + 1}"}
        for i, row_id in enumerate(sorted(ids[400:800]))
    }
    tokens_by_id = (
        random_chain
        | sorted_chain
        | {row_id: {"hub"} for row_id in ids[800:1_400]}
        | {row_id: set() for row_id in ids[1_400:]}
    )
    df = _create_dataframe(
        spark,
        id=list(tokens_by_id),
        tokens=[[*row_tokens, None] for row_tokens in tokens_by_id.values()],
    )
    expected = sorted(
        (row_id, min(members))
        for row_id, members in find_clusters(tokens_by_id).items()
    )
    assert values(with_clusters(df), "id", "cluster_id") == expected


def test_mention_counts_match_substring_search(spark):
    rng = Random(2)

    def generate_text(length: int) -> str:
        return "".join(rng.choices("aab]^\\\n?é\U0001f3e0", k=length))

    texts = [generate_text(rng.randrange(60)) for _ in range(200)]
    terms = sorted(
        (
            {generate_text(rng.randrange(1, 6)) for _ in range(150)}
            | {text[3:17] for text in texts[:40]}
        )
        - {""}
    )
    counts_df = count_mentions(
        _create_dataframe(spark, text=texts),
        F.col("text"),
        _create_dataframe(spark, term=terms),
    )
    assert values(counts_df, "term", "mentions") == [
        (term, sum(term in text for text in texts)) for term in terms
    ]


def test_indexed_term_search_returns_matching_values(spark):
    towns_df = _create_dataframe(spark, value=["Long Meadowbrook", "Meadow", "", None])
    terms_df = _create_dataframe(
        spark, term=["MEADOW", "g meadowbroo", "g meadowbrooks", "l%k", "_", "%"]
    )
    assert values(matching_terms(towns_df, terms_df), "term", "value") == [
        ("%", ""),
        ("%", "Long Meadowbrook"),
        ("%", "Meadow"),
        ("MEADOW", "Long Meadowbrook"),
        ("MEADOW", "Meadow"),
        ("_", "Long Meadowbrook"),
        ("_", "Meadow"),
        ("g meadowbroo", "Long Meadowbrook"),
        ("l%k", "Long Meadowbrook"),
    ]


def test_mention_search_shuffles_few_false_positives_for_random_terms(
    spark, large_table_plans
):
    rng = Random(5)
    words = sorted(
        {
            "".join(rng.choices(ascii_letters + digits, k=rng.randint(5, 10)))
            for _ in range(6_000)
        }
    )
    terms = words[::2]
    texts = [
        " ".join([*rng.sample(words[1::2], 15), rng.choice(words)]) for _ in range(300)
    ]
    texts_df = _create_dataframe(spark, text=texts)
    terms_df = _create_dataframe(spark, term=terms)
    expected = [(term, sum(term in text for text in texts)) for term in terms]
    assert (
        values(count_mentions(texts_df, F.col("text"), terms_df), "term", "mentions")
        == expected
    )
    assert find_candidate_mentions(
        texts_df, F.col("text"), terms_df
    ).count() < 1.2 * sum(mentions for _, mentions in expected)


@pytest.mark.parametrize(("crowded", "long_text"), [(10_000, 64), (1, 64), (1, 4)])
def test_similar_pairs_match_brute_force_edit_distance(
    spark, monkeypatch, crowded, long_text
):
    monkeypatch.setattr(similarity, "CROWDED_BLOCK", crowded)
    monkeypatch.setattr(similarity, "LONG_TEXT", long_text)
    rng = Random(3)
    texts = sorted(
        {
            "".join(rng.choices("aab\U0001f3e0", k=rng.randrange(1, 11)))
            for _ in range(300)
        }
    )
    pairs_df = similarity.find_similar_pairs(
        _create_dataframe(spark, town=["x"] * len(texts), text=texts), ["town"], "text"
    )
    distances = ((a, b, edit_distance(a, b)) for a, b in combinations(texts, 2))
    actual_df = pairs_df.select(
        F.col("a.text").alias("a"), F.col("b.text").alias("b"), "distance"
    )
    assert values(actual_df, "a", "b", "distance") == [
        pair for pair in distances if pair[2] <= 2
    ]


def test_slots_count_distinct_bounds_at_or_below_each_point(spark):
    slots_df = slots(
        _create_dataframe(spark, point=[-1, 5, 5, 7, 99]),
        _create_dataframe(spark, point=[5, 9, 9]),
    )
    assert values(slots_df, "point", "slot") == [
        (-1, 0),
        (5, 1),
        (7, 1),
        (9, 2),
        (99, 2),
    ]


def test_range_blocks_cover_each_value_exactly_once(spark):
    rng, widths = Random(4), block_widths(10**15 - 1)
    points = sorted(
        {
            0,
            widths[-1] - 1,
            *(rng.randrange(10 ** rng.randrange(1, 16)) for _ in range(150)),
        }
    )
    ranges = sorted(
        {
            (0, widths[-1]),
            *((rng.choice(points), rng.choice(points) + 1) for _ in range(80)),
        }
    )
    starts, ends = map(list, zip(*ranges))
    range_blocks_df = explode_range_blocks(
        _create_dataframe(spark, start=starts, end=ends),
        F.col("start"),
        F.col("end"),
        widths,
    )
    joined_df = range_blocks_df.join(
        explode_point_blocks(
            _create_dataframe(spark, value=points), F.col("value"), widths
        ),
        BLOCK_COLUMNS,
    )
    expected = [
        (start, end, value)
        for start, end in ranges
        for value in points
        if start <= value < end
    ]
    assert values(joined_df, "start", "end", "value") == expected


def test_spatial_join_matches_points_inside_polygons_excluding_holes(spark):
    exterior = [[0, 0], [4, 0], [4, 4], [2, 2], [0, 4], [0, 0]]
    hole = [[1, 0.5], [3, 0.5], [2, 1.5], [1, 0.5]]
    geometries = {
        "notched": {"type": "Polygon", "coordinates": [exterior, hole]},
        "with island": {
            "type": "MultiPolygon",
            "coordinates": [[exterior, hole], [], [hole]],
        },
        "a dot": {"type": "Polygon", "coordinates": [[[1, 1]] * 4]},
        "one coordinate": {"type": "Polygon", "coordinates": [[[0], [9], [3], [0]]]},
        "words": {"type": "Polygon", "coordinates": [[["a", "b"]] * 4]},
        "a point": {"type": "Point", "coordinates": [2, 1]},
        "bare": {"type": "Polygon"},
    }
    areas_df = _create_dataframe(
        spark, name=list(geometries), geojson=list(map(json.dumps, geometries.values()))
    )
    points_df = _create_dataframe(
        spark, x=[0.5, 2.0, 2.0, 1e308, None], y=[2.0, 1.0, 3.0, -1e308, 1.0]
    )
    matches = values(
        join_points_to_polygons(points_df, "x", "y", areas_df, "geojson"),
        "x",
        "y",
        "name",
    )
    assert matches == [
        (0.5, 2.0, "notched"),
        (0.5, 2.0, "with island"),
        (2.0, 1.0, "with island"),
    ]


def test_serializes_nested_columns_to_json(spark):
    nested_df = spark.sql(
        "SELECT 1 AS id, map('a', NULL) AS m, array(1, 2) AS a, named_struct('x', string(NULL)) AS s"
    )
    assert collect_rows(serialize_nested_columns(nested_df)) == [
        {"id": 1, "m": '{"a":null}', "a": "[1,2]", "s": '{"x":null}'}
    ]
