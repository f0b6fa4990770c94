"""Tests for the built-in queries and the pipeline. All low-quality text, duplicates and credentials injected here are synthetic."""

import zlib
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from hearthline.llm import queries, queries_sql
from hearthline.llm.secret_scan import MASK
from hearthline.sources.scratch import materialize
from tests.llm.corpora import (
    documents,
    labels,
    make_edge_case_rows,
    generate_random_text,
    sort_null_safe,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    data_folder,
    collect_rows,
    stored_rows,
    values,
)


def _stored(table: str, column: str) -> dict:
    return {
        row["doc_id"]: row[column] for row in stored_rows(data_folder("sf0.01"), table)
    }


def test_repeated_passages_match_reference_sql(spark):
    data_dir = data_folder("sf0.001")
    assert_matches_sql(
        queries.repeated_passages(spark, data_dir),
        data_dir,
        queries_sql.REPEATED_PASSAGES_SQL,
    )


def test_written_shards_contain_all_documents(spark):
    texts = {
        doc_id: text.encode() for doc_id, text in _stored("documents", "text").items()
    }
    rows = values(
        queries.shuffled_shards(spark, data_folder("sf0.01")),
        "doc_id",
        "size",
        "text_crc32",
        "shard",
    )
    assert [row[:3] for row in rows] == [
        (doc_id, len(text) + 16, zlib.crc32(text))
        for doc_id, text in sorted(texts.items())
    ]
    assert {row[3] for row in rows} == set(range(40))


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "accuracy"),
    [
        (queries.quality_scores, "quality", 4, 2, 0.97),
        (queries.toxicity_scores, "toxic", 5, 0, 0.95),
    ],
)
def test_held_out_accuracy_meets_threshold(spark, query, label, folds, fold, accuracy):
    rows = collect_rows(query(spark, data_folder("sf0.01")))
    true_labels = _stored("labels", label)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % folds == fold)
        for row in rows
    )
    correct = [
        row["predicted"] == true_labels[row["doc_id"]]
        for row in rows
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert sum(correct) >= accuracy * len(correct) > 0


def test_token_digests_match_tokenizers_library(spark):
    tokenizer = Tokenizer.from_file(queries.word_vocabulary_path())
    texts = _stored("documents", "text")
    for row in collect_rows(queries.token_digests(spark, data_folder("sf0.01"))):
        token_ids = tokenizer.encode(
            texts.pop(row["doc_id"]), add_special_tokens=False
        ).ids
        assert row["n_tokens"] == len(token_ids)
        assert (
            row["ids_sha256"]
            == sha256(
                b"".join(token_id.to_bytes(4, "little") for token_id in token_ids)
            ).hexdigest()
        )
        assert (
            row["decoded_sha256"]
            == sha256(
                tokenizer.decode(token_ids, skip_special_tokens=False).encode()
            ).hexdigest()
        )
    assert not texts


def test_pii_counts_and_digest_use_rule_based_spans(spark):
    kinds = ("email", "ip", "card", "phone")
    rows = collect_rows(queries.personal_data(spark, data_folder("sf0.01")))
    assert all(any(row[f"n_{kind}"] for row in rows) for kind in kinds)
    for row in rows:
        rule_spans = [
            span for span in row["spans"].split(",") if span.partition(":")[0] in kinds
        ]
        assert sum(row[f"n_{kind}"] for kind in kinds) == len(rule_spans)
        assert row["base_sha256"] == sha256(",".join(rule_spans).encode()).hexdigest()


def _write_data_dir(
    spark, data_dir, docs, label_rows: list[tuple], benchmark_texts: list[str]
) -> str:
    docs.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        str(data_dir / "documents.parquet")
    )
    labels_df = labels(spark, "quality", label_rows).withColumn(
        "toxic", 1 - F.col("quality")
    )
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    documents(spark, benchmark_texts).withColumnRenamed(
        "doc_id", "item_id"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, tmp_path):
    rng = Random(10)
    clean = [generate_random_text(rng, 900) for _ in range(40)]
    benchmark_text = generate_random_text(rng, 30)
    low_quality = [
        generate_random_text(rng, 200).replace(" ", " ### ") for _ in range(20)
    ]
    contaminated = f"{generate_random_text(rng, 300)} {benchmark_text}"
    secret_prefix = generate_random_text(rng, 300) + " password="
    texts = [
        *clean,
        *low_quality,
        clean[0],
        clean[1] + " ka",
        contaminated,
        secret_prefix + "7c1e9b04a5f3d286",
    ]
    docs = documents(spark, texts).withColumns(
        {"lang": F.lit("xx"), "source": F.lit("web")}
    )
    data_dir = _write_data_dir(
        spark,
        tmp_path,
        docs,
        [(doc_id, int(doc_id < 40)) for doc_id in range(10, 55)],
        [benchmark_text],
    )

    tokenizer = Tokenizer.from_file(queries.word_vocabulary_path())
    expected_rows = [*enumerate(clean), (63, secret_prefix + MASK)]
    assert values(corpus_pipeline.run(spark, data_dir), "doc_id", "ids") == [
        (doc_id, tokenizer.encode(text).ids) for doc_id, text in expected_rows
    ]


@pytest.mark.parametrize(
    ("rows", "counts"),
    [(make_edge_case_rows(), [13, 8, 7, 7, 7]), ([], [0] * 5)],
    ids=["odd rows", "no rows"],
)
def test_all_stages_handle_edge_cases(spark, tmp_path, rows, counts):
    edge_case_df = with_conflicting_columns(documents(spark, rows))
    data_dir = _write_data_dir(
        spark,
        tmp_path,
        edge_case_df,
        [(4, 1), (None, 0), (5, None)],
        [text for _, text in rows[-1:]],
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes = docs.dtypes
    for (name, stage), count in zip(corpus_pipeline.STAGES, counts, strict=True):
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.count() == count


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), []], ids=["odd rows", "no rows"]
)
def test_all_builtin_queries_handle_edge_cases(spark, tmp_path, rows):
    edge_case_df = with_conflicting_columns(documents(spark, rows))
    data_dir = _write_data_dir(
        spark,
        tmp_path,
        edge_case_df,
        [(6, 1), (8, 0), (None, 0), (5, None)],
        [text for _, text in rows[-1:]],
    )
    embeddings_df = edge_case_df.selectExpr(
        "doc_id vec_id",
        "array(float(length(text)), 1F) embedding",
        "int(doc_id % 2) label",
    )
    embeddings_df.write.parquet(f"{data_dir}/embeddings.parquet")
    per_row_queries = [
        *(
            queries.shuffled_shards,
            queries.secret_findings,
            queries.repeated_passages,
            queries.quality_scores,
        ),
        *(
            queries.toxicity_scores,
            queries.token_digests,
            queries.simhash_groups,
            queries.personal_data,
        ),
        *(
            queries.embedding_duplicates,
            queries.resampled_documents,
            queries.token_alignments,
        ),
    ]
    with ThreadPoolExecutor(4) as pool:
        leaks, *results = pool.map(
            lambda query: query(spark, data_dir).collect(),
            [queries.benchmark_leaks, *per_row_queries],
        )
    assert sorted(map(tuple, leaks)) == [(doc_id, 0, 1) for doc_id, _ in rows[-3:]]
    for result in results:
        assert sort_null_safe([row[0] for row in result]) == sort_null_safe(
            [doc_id for doc_id, _ in rows]
        )
