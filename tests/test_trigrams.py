"""Tests that postings built from bounded-size chunks map each trigram to exactly the rows that contain it."""

from pyspark.sql import functions as F

from hearthline.functions.bitmaps import members
from hearthline.operators import trigrams
from tests.support import random_text, shuffled, values


def test_small_chunks_and_runs_index_all_trigrams_without_shuffle(spark, monkeypatch):
    monkeypatch.setattr(trigrams, "PIECE_CHARACTERS", 50)
    monkeypatch.setattr(trigrams, "RUN_POSTINGS", 500)
    texts = dict(
        enumerate(
            [
                "",
                "a\0",
                "é😀x",
                *(random_text(length, length) for length in range(160)),
            ],
            -70,
        )
    )
    df = spark.createDataFrame([*texts.items(), (500, None)], "id long, data string")
    row_id_col = F.explode(members(F.col("word"), F.col("bits")))
    postings_df = trigrams.build_trigram_postings(df, "data", "id").withColumn(
        "id", row_id_col
    )
    metrics = shuffled(spark, lambda: set(values(postings_df, "id", "gram")))

    padded = {
        row_id: text.lower().replace("é", "?").replace("😀", "?") + "???"
        for row_id, text in texts.items()
    }
    assert metrics.result == {
        (row_id, text[i : i + 3])
        for row_id, text in padded.items()
        for i in range(len(text) - 2)
    }
    assert metrics.rows == 0
