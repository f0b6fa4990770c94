"""Predefined corpus queries. Each takes a SparkSession and a data directory, and runs one operator over all documents.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic), `benchmark`
(item_id, text) and `embeddings` (vec_id, embedding, label). Where an operator returns texts or ids, the query reports
their digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.llm import bpe
from hearthline.llm.alignment import (
    TokenizerPair,
    align_tokens,
    count_links,
    with_link_support,
)
from hearthline.llm.decontamination import find_contamination
from hearthline.llm.dictionary import Dictionary, common_words
from hearthline.llm.embedding_dedup import embedding_groups
from hearthline.llm.frames import text_or_empty, use_small_batches
from hearthline.llm.pii import PiiModel, find_pii, train_pii_model
from hearthline.llm.pii_candidates import CERTAIN_GENERATORS
from hearthline.llm.pii_examples import generate_pii_examples
from hearthline.llm.quality import QUALITY_THRESHOLD, score_quality, train_quality_model
from hearthline.llm.resampling import fit_importance, with_sample_ranks, with_weights
from hearthline.llm.secret_examples import generate_secret_examples
from hearthline.llm.secret_scan import SecretForest, scan_secrets, train_secret_forest
from hearthline.llm.sharding import write_shards
from hearthline.llm.simhash import near_duplicate_groups
from hearthline.llm.substring_dedup import remove_repeated_passages
from hearthline.llm.toxicity import score_toxicity, train_toxicity_model
from hearthline.llm.training import in_fold
from hearthline.sources.scratch import materialize, new_scratch_path
from hearthline.sources.tables import read_table

NUM_SHARDS = 40
RECORD_HEADER_BYTES = 16
TOXICITY_THRESHOLD = 0.5

# The number of folds, and the fold whose labels are held out.
QUALITY_FOLD = 4, 2
TOXICITY_FOLD = 5, 0


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def word_vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the vocabulary that the queries use for encoding."""
    return tokenizer_path("word_bpe_49k.json", tokenizer_dir)


def tokenizer_pair(tokenizer_dir: str | None = None) -> TokenizerPair:
    """Load the two tokenizers used for token alignment."""
    filenames = "byte_bpe_50k.json", "piece_bpe_32k.model"
    return TokenizerPair.from_files(
        *(tokenizer_path(filename, tokenizer_dir) for filename in filenames)
    )


def train_default_secret_forest(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> SecretForest:
    """Train a random forest on synthetic findings, using the vocabulary's words as its dictionary."""
    dictionary = Dictionary.from_vocabulary(word_vocabulary_path(tokenizer_dir))
    return train_secret_forest(generate_secret_examples(spark, dictionary), dictionary)


def train_default_pii_model(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> PiiModel:
    """Train a PII model on synthetic sentences, using common words from a cased vocabulary."""
    return train_pii_model(
        generate_pii_examples(spark),
        common_words(tokenizer_path("byte_bpe_50k.json", tokenizer_dir)),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    use_small_batches(spark)
    return read_table(spark, data_dir, "documents")


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, joining the fields of each span with colons."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[field] for field in fields))
        ),
        ",",
    )


def _digest_unless_empty(column: str) -> Column:
    return F.when(F.col(column) == "", "").otherwise(F.sha2(column, 256))


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the corpus, write it as 40 shards with equal row counts, and return each document's location."""
    sharded = write_shards(
        _read_documents(spark, data_dir), new_scratch_path(spark, "shards"), NUM_SHARDS
    )
    text_bytes = text_or_empty().cast("binary")
    return sharded.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate and secret counts, its secret spans, and the digest of its masked text."""
    return scan_secrets(
        _read_documents(spark, data_dir),
        train_default_secret_forest(spark),
        path="source",
    ).select(
        "doc_id",
        F.col("n_candidates").cast("long"),
        F.size("secrets").cast("long").alias("n_secrets"),
        _format_spans(F.col("secrets"), "start", "end").alias("spans"),
        F.sha2("masked", 256).alias("masked_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 35-word window that occurs more than once in the corpus and summarize each remaining text."""
    deduplicated = remove_repeated_passages(_read_documents(spark, data_dir), window=35)
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out one of four folds from training."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(*QUALITY_FOLD)
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(score_quality(docs, model), held_out, QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out one of five folds from training."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(*TOXICITY_FOLD)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(
        score_toxicity(docs, model), held_out, TOXICITY_THRESHOLD
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return bpe.round_trip(
        _read_documents(spark, data_dir), word_vocabulary_path()
    ).select(
        "doc_id",
        F.expr("length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    return find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its group, linking at Hamming distance <= 4."""
    groups = near_duplicate_groups(
        _read_documents(spark, data_dir), shingle=4, distance=4
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of the spans flagged `certain`."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    annotated = find_pii(
        _read_documents(spark, data_dir), train_default_pii_model(spark)
    )
    certain_spans = F.filter("spans", lambda span: span["certain"])
    return annotated.select(
        "doc_id",
        *(count_spans(generator.kind) for generator in CERTAIN_GENERATORS),
        F.sha2(_format_spans(certain_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans"), "kind", "start", "end").alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links, duplicate group and keep flag within its label, at a cosine threshold of 0.93."""
    use_small_batches(spark)
    return embedding_groups(
        read_table(spark, data_dir, "embeddings"), cosine=0.93, within="label"
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against the benchmark, and its rank if it is in the 25% sample."""
    docs = _read_documents(spark, data_dir)
    weighted = with_weights(
        docs, fit_importance(docs, read_table(spark, data_dir, "benchmark"))
    )
    doc_weights = weighted.select("doc_id", "n_words", "n_features", "weight")
    return with_sample_ranks(doc_weights, percent=25, min_words=20, seed=7).drop(
        "n_words"
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's token alignment groups for two tokenizers, and the corpus frequency of their links."""
    tokenizers = tokenizer_pair()
    count_cols = ["n_a", "n_b", "n_groups", "n_links"]
    aligned = align_tokens(_read_documents(spark, data_dir), tokenizers)
    aligned = aligned.withColumn("groups_sha256", _digest_unless_empty("groups"))
    materialized = materialize(
        aligned.select("doc_id", "ids_a", "ids_b", *count_cols, "groups_sha256"),
        "aligned",
        compact=True,
    )
    with_support = with_link_support(
        materialized, count_links(materialized, tokenizers), tokenizers
    )
    return with_support.select(
        "doc_id", *count_cols, "n_best", "count_sum", "groups_sha256"
    )
