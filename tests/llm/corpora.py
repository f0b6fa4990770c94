"""Small synthetic test corpora generated from random syllables."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ka lo mi ne su ta ri po de an el or us é ün ño".split()

# Output and internal column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "result row key order label score ids decoded spans secrets masked fingerprint lexicon digest high bucket position"
    " copy shard slot draw fold item_id text_hash runs count a.b"
).split()

Row = tuple[int | None, str | None]


def generate_random_text(rng: Random, num_words: int) -> str:
    """Generate space-separated random words of one to four syllables."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: list[Row] | list[str]) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) rows, or from texts assigned IDs starting at 0."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    ids = pa.array([doc_id for doc_id, _ in pairs], pa.int64())
    texts = pa.array([text for _, text in pairs], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        3
    )


def make_edge_case_rows() -> list[Row]:
    """Return rows with null, empty, blank and long texts, a huge word, null IDs, and duplicate IDs, texts and rows."""
    rng = Random(1)
    duplicate_text = generate_random_text(rng, 60)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, generate_random_text(rng, 30_000)),
        (5, "x" * 100_000),
        (None, None),
    ]
    rows += [
        (None, generate_random_text(rng, 50)),
        (6, generate_random_text(rng, 50)),
        (6, generate_random_text(rng, 50)),
        (-7, "😀 \x00 İ ß ΑΣ"),
    ]
    return rows + [(8, duplicate_text), (8, duplicate_text), (9, duplicate_text)]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add a map column, a null `source` column and a string column for each conflicting name."""
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return docs.withColumns(
        extra_columns
        | {
            "source": F.lit(None).cast("string"),
            "tags": F.create_map(F.lit("k"), "doc_id"),
        }
    )


def labels(
    spark: SparkSession, label_col: str, rows: list[tuple[int | None, int | None]]
) -> DataFrame:
    """Create a DataFrame of (doc_id, label) rows with the label column named `label_col`."""
    return spark.createDataFrame(rows, f"doc_id long, {label_col} int")


def sort_null_safe(rows: list) -> list:
    """Sort rows by their repr so that lists containing nulls can be compared deterministically."""
    return sorted(rows, key=repr)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Count the shuffle records written. The DataFrame must already have been collected with AQE disabled."""
    stack = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total
