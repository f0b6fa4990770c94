"""Sample labelled documents for classifier training."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthline.llm.frames import text_or_empty
from hearthline.operators.rows import union_all
from hearthline.sources.scratch import materialize

# Sampling preserves class proportions, but the minority class gets at least this fraction if it has enough rows.
RARE_CLASS_SHARE = 0.05


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. False for a null id."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold,
        F.lit(False),
    )


def _sample_ids(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int
) -> DataFrame:
    """Return (doc_id, label, draw) for a stratified sample of at most `max_rows` labelled documents."""
    valid_labels = labels.select(
        "doc_id", F.col(label).try_cast("int").alias("label")
    ).filter("label IN (0, 1)")
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .withColumn("draw", F.xxhash64("doc_id"))
    )
    matched = materialize(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi"),
        "labels",
    )
    class_counts = matched.agg(
        *(F.count_if(F.col("label") == value) for value in (0, 1))
    ).first()
    minority_class = int(class_counts[1] < class_counts[0])
    minority_fraction = max(
        class_counts[minority_class] / max(sum(class_counts), 1), RARE_CLASS_SHARE
    )
    minority_quota = min(
        class_counts[minority_class], math.ceil(max_rows * minority_fraction)
    )
    quotas = {
        minority_class: minority_quota,
        1 - minority_class: max_rows - minority_quota,
    }
    return union_all(
        matched.filter(F.col("label") == value).orderBy("draw").limit(quota)
        for value, quota in quotas.items()
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return (draw, text, label) for at most `max_rows` distinct, untruncated texts, up to `max_bytes` in total.

    Labels with no matching document do not count toward the limits. Sampling is stratified by class and ordered by id hash,
    so it is independent of partitioning. Only the sampled ids are broadcast, and only their texts are shuffled. Null ids
    and labels other than 0 and 1 are ignored. Conflicting labels for an id or text resolve to 1. An id with multiple
    texts uses the one that sorts first. Texts larger than a tenth of `max_bytes` are skipped.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    sampled_texts = texts.join(
        F.broadcast(_sample_ids(docs, labels, label, max_rows)), "doc_id"
    )
    eligible = sampled_texts.filter(F.octet_length("text") <= max_bytes // 10)
    sample = materialize(
        eligible.groupBy("draw", "label").agg(F.min("text").alias("text")), "sample"
    )

    deduped = sample.groupBy(
        F.xxhash64("text"), F.octet_length("text").alias("bytes")
    ).agg(F.min("draw").alias("draw"), F.max("label").alias("label"))
    # Interleave the classes by percent rank so the byte limit drops the same fraction of each.
    ranked = deduped.coalesce(1).withColumn(
        "turn", F.percent_rank().over(Window.partitionBy("label").orderBy("draw"))
    )
    cumulative = ranked.withColumn(
        "spent", F.sum("bytes").over(Window.orderBy("turn", "draw"))
    )
    within_limit = cumulative.filter(F.col("spent") <= max_bytes).select(
        "draw", "label"
    )
    return sample.drop("label").join(F.broadcast(within_limit), "draw")
