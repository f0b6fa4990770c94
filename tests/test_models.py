"""Test that the models beat their baselines on held-out data and return a valid prediction for every row."""

import math
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from hearthline.models.health import estimate_health, health_errors
from hearthline.models.prices import estimate_prices, price_errors
from hearthline.models.rentals import area_under_curve
from hearthline.plans import estimates
from hearthline.sources.tables import read_table
from tests.support import (
    MIDNIGHT,
    assert_same_rows,
    data_folder,
    create_dataframe,
    listing,
    collect_rows,
    values,
    write_tables,
)


def _train_test_split(rows: list[dict]) -> tuple[list[dict], list[dict]]:
    assert all(
        (row["id"] % 5 == 0) == (row["split"] == "test")
        for row in rows
        if row["split"] in ("train", "test")
    )
    return [row for row in rows if row["split"] == "train"], [
        row for row in rows if row["split"] == "test"
    ]


def test_price_model_beats_property_type_median_baseline(spark):
    predictions_df = estimate_prices(
        read_table(spark, data_folder("sf0.01"), "listings")
    )
    train, test = _train_test_split(
        [
            row | {"price": float(row["price"] or "nan")}
            for row in collect_rows(predictions_df)
        ]
    )
    property_types = {row["property_type"] for row in train}
    medians = {
        property_type: median(
            row["price"] for row in train if row["property_type"] == property_type
        )
        for property_type in property_types
    }
    model_error = median(abs(row["estimate"] / row["price"] - 1) for row in test)
    baseline_error = median(
        abs(medians[row["property_type"]] / row["price"] - 1) for row in test
    )
    assert model_error <= 0.7 * baseline_error
    assert all(
        row["implausible"] == (not 1 / 3 <= row["price"] / row["estimate"] <= 3)
        for row in test
    )
    assert values(price_errors(predictions_df), "error", "baseline_error") == [
        pytest.approx((model_error, baseline_error), abs=0.01)
    ]


def test_rental_classifier_meets_auc_threshold(spark):
    predictions_df = estimates.learned_rental_detector(spark, data_folder("sf0.01"))
    _, test = _train_test_split(collect_rows(predictions_df))
    positive_scores, negative_scores = (
        [row["score"] for row in test if row["is_rental"] == label]
        for label in (True, False)
    )
    auc = mean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    assert auc >= 0.85
    assert values(area_under_curve(predictions_df), "area_under_curve") == [
        pytest.approx(auc, abs=1e-12)
    ]


def test_health_model_beats_mean_baseline(spark):
    predictions_df = estimates.learned_health_score(spark, data_folder("sf0.01"))
    train, test = _train_test_split(collect_rows(predictions_df))
    train_mean = mean(row["health_score"] for row in train)
    model_error = mean(abs(row["estimate"] - row["health_score"]) for row in test)
    baseline_error = mean(abs(train_mean - row["health_score"]) for row in test)
    assert model_error <= 0.7 * baseline_error
    assert values(health_errors(predictions_df), "error", "baseline_error") == [
        pytest.approx((model_error, baseline_error))
    ]


def test_health_model_learns_rare_stage_despite_high_cardinality(spark):
    common_rows = [
        {"id": row_id, "stage": f"stage {row_id % 59}", "health_score": 20}
        for row_id in range(1_180)
    ]
    rare_rows = [
        {"id": row_id, "stage": "rare", "health_score": 90}
        for row_id in range(2_000, 2_012)
    ]
    predictions_df = estimate_health(
        create_dataframe(spark, "crm_contacts", common_rows + rare_rows), MIDNIGHT
    )
    assert min(values(predictions_df.filter("id >= 2000"), "estimate")) > 80


def test_held_out_labels_do_not_leak_into_training(spark):
    def assert_predictions_unchanged(
        model, table_name: str, label_col: str, corrupted_label: object
    ) -> None:
        original_df = read_table(spark, data_folder("sf0.001"), table_name)
        corrupted_df = original_df.withColumn(
            label_col,
            F.when(F.col("id") % 5 == 0, corrupted_label).otherwise(F.col(label_col)),
        )
        assert_same_rows(
            *(
                collect_rows(model(df).select("id", "estimate"))
                for df in (corrupted_df, original_df)
            )
        )

    assert_predictions_unchanged(estimate_prices, "listings", "listprice", "123456")
    assert_predictions_unchanged(
        lambda df: estimate_health(df, MIDNIGHT), "crm_contacts", "health_score", 0
    )


@pytest.mark.parametrize("tables", ["odd", "no labels", "one label"])
def test_predictions_are_valid_on_edge_case_data(spark, odd_dir, tmp_path, tables):
    has_label = tables == "one label"
    priced_listing = listing(
        1, "b", {"PROPERTY_TYPE": "SF" if has_label else ""}, listprice="9"
    )
    sparse_tables = {
        "listings": [listing(5, "a", {"PROPERTY_TYPE": "CC"}), priced_listing],
        "crm_contacts": [
            {"id": 5},
            {"id": 1, "health_score": 30 if has_label else None},
        ],
    }
    input_dir = odd_dir if tables == "odd" else write_tables(tmp_path, **sparse_tables)
    prices = values(estimates.learned_price_estimate(spark, input_dir), "estimate")
    rental_scores = values(estimates.learned_rental_detector(spark, input_dir), "score")
    health_scores = values(estimates.learned_health_score(spark, input_dir), "estimate")
    assert prices and all(math.isfinite(price) and price > 0 for price in prices)
    assert rental_scores and all(0 <= score <= 1 for score in rental_scores)
    assert health_scores and all(
        0 <= health_score <= 100 for health_score in health_scores
    )
