"""Convert raw documents to token ids: filter by quality, near-deduplicate, decontaminate, mask secrets, tokenize.

Each stage takes the session, the previous stage's output, and the data directory, from which it may read
`labels` or `benchmark`. All stages except the last preserve their input columns, regardless of name. No stage
truncates long texts, and every stage returns an empty DataFrame for empty input.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.llm import bpe
from hearthline.llm.decontamination import drop_contaminated
from hearthline.llm.frames import use_small_batches
from hearthline.llm.quality import drop_low_quality, train_quality_model
from hearthline.llm.queries import (
    QUALITY_FOLD,
    train_default_secret_forest,
    word_vocabulary_path,
)
from hearthline.llm.secret_scan import mask_secrets
from hearthline.llm.simhash import drop_near_duplicates
from hearthline.llm.training import in_fold
from hearthline.session import build_session
from hearthline.sources.scratch import materialize, temporary_scratch
from hearthline.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If no document is labeled low quality, all are kept.

    Null, empty and very long texts are scored normally, and duplicate rows are kept or dropped together. Retained
    rows are unchanged, including extra columns. Empty input produces empty output.
    """
    use_small_batches(spark)
    labels = read_table(spark, sf_dir, "labels").filter(~in_fold(*QUALITY_FOLD))
    return drop_low_quality(docs, train_quality_model(docs, labels))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row in each SimHash cluster. Duplicate rows share a cluster, as do texts with no words.

    All shingles are used, even for very long texts. Retained rows are unchanged, including extra columns. Empty
    input produces empty output.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs, shingle=4, distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item anywhere in their text. Null and empty texts never match.

    Duplicate rows are kept or dropped together. Retained rows are unchanged, including extra columns. Empty input
    produces empty output.
    """
    use_small_batches(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in each text and recompute `n_chars`. No rows are dropped, and null texts remain null.

    Very long texts are scanned in full, and a null `source` is treated as empty. Other columns are unchanged. Empty
    input produces empty output.
    """
    masked = mask_secrets(docs, train_default_secret_forest(spark), path="source")
    return masked.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return (doc_id, ids, n_tokens) for every row, including duplicates. Null and empty texts produce no token ids.

    Very long texts and words are encoded in full. Other columns are dropped. Empty input produces empty output.
    """
    use_small_batches(spark)
    return bpe.encode(docs, word_vocabulary_path()).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each stage's output as Parquet in scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line and clean up its scratch space."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    with temporary_scratch():
        run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
