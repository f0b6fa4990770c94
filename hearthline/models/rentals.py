"""Classify rentals by description and size to detect those mislabeled as for sale.

Naive Bayes on hashed words and size buckets trains in one pass, and model size does not depend on the vocabulary.
"""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.functions.text import (
    empty_as_null,
    null_as_empty,
    number,
    positive_number,
)
from hearthline.listings.documents import feed, read_keys
from hearthline.listings.duplicates import current_listings
from hearthline.models.training import TEST, TRAIN, in_split, split
from hearthline.operators.windows import running_sums
from hearthline.sources.scratch import materialize

RENTAL_TYPE = "RN"

NUM_HASH_FEATURES = 2**14
SMOOTHING = 0.05


def _tokens() -> Column:
    words = F.regexp_extract_all(
        F.lower(null_as_empty(F.col("remarks"))), F.lit(r"\p{L}+"), 0
    )
    buckets = {
        "bedrooms": F.floor(number(F.col("bedrooms"))),
        "baths": F.floor(number(F.col("baths"))),
        "area": F.floor(3 * F.log2(positive_number(F.col("area")))),
    }
    return F.array_union(
        words,
        F.array(
            *(
                F.concat_ws("", F.lit(f"{name}="), bucket)
                for name, bucket in buckets.items()
            )
        ),
    )


def _build_examples(listings: DataFrame) -> DataFrame:
    fields = {
        "property_type": feed("PROPERTY_TYPE"),
        "remarks": feed("REMARKS"),
        "bedrooms": feed("NO_BEDROOMS"),
        "baths": feed("NO_FULL_BATHS"),
        "area": feed("SQUARE_FEET"),
    }
    current = current_listings(
        read_keys(listings, **fields).select("listing_key", "id", "updated_at", *fields)
    )
    is_rental = empty_as_null(F.col("property_type")) == RENTAL_TYPE
    return current.select(
        "id",
        "listing_key",
        split(is_rental, "unlabelled").alias("split"),
        is_rental.alias("is_rental"),
        _tokens().alias("tokens"),
    )


def score_rentals(listings: DataFrame) -> DataFrame:
    """Return each current listing with its `split`, `is_rental` label and predicted rental probability as `score`."""
    examples = materialize(_build_examples(listings), "rental-examples")
    labels = examples.filter(in_split(TRAIN)).agg(F.collect_set("is_rental")).first()[0]
    if len(labels) < 2:
        return examples.drop("tokens").withColumn(
            "score", F.lit(float(labels[0]) if labels else 0.5)
        )

    hashed = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_HASH_FEATURES
    ).transform(examples)
    train = hashed.filter(in_split(TRAIN)).withColumn(
        "label", F.col("is_rental").cast("double")
    )
    scored = NaiveBayes(smoothing=SMOOTHING).fit(train).transform(hashed)
    return scored.select(
        "id",
        "listing_key",
        "split",
        "is_rental",
        vector_to_array("probability")[1].alias("score"),
    )


def area_under_curve(scores: DataFrame) -> DataFrame:
    """Return one row with the test ROC AUC: the probability that a rental outscores a non-rental. Ties count as half."""
    by_score = scores.filter(in_split(TEST)).groupBy("score")
    class_counts = by_score.agg(
        F.count_if("is_rental").alias("rentals"),
        F.count_if(~F.col("is_rental")).alias("others"),
    )
    cumulative_counts = running_sums(
        materialize(class_counts, "scores"),
        [],
        ["score"],
        others_so_far=F.col("others"),
    )
    negatives_below = F.col("others_so_far") - F.col("others") / 2
    num_pairs = F.sum("rentals").cast("double") * F.sum("others")
    return cumulative_counts.withColumn("wins", F.col("rentals") * negatives_below).agg(
        F.zeroifnull(F.sum(F.col("rentals") + F.col("others"))).alias("test_rows"),
        F.try_divide(F.sum("wins"), num_pairs).alias("area_under_curve"),
    )
