"""Split feed files that are too large for one task into parts that are each a valid feed file.

Spark splits a text file into blocks at line breaks, but a line break may fall inside a quoted field. Each block's final
quote state is therefore computed for both initial states: outside and inside quotes. Composing these transitions, one
small row per block, gives each block's actual initial state. If a block starts mid-record, the rest of that record is
moved to the block where the record started.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from hearthline.feeds.syntax import (
    decode,
    ends_in_quotes,
    first_line,
    filter_record_lines,
    split_lines,
)
from hearthline.functions.text import null_as_empty
from hearthline.operators.joins import salted_join
from hearthline.sources.files import literal_path, normalize_file_uri
from hearthline.sources.scratch import materialize

# Each block is a few megabytes, so limit the number of blocks per scratch file.
BLOCK_LINES = 8_192
BLOCKS_PER_FILE = 32


def _preceding_rows_window(order_col: str) -> WindowSpec:
    return (
        Window.partitionBy("large_path")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _concat_ordered_text(order_col: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, "text")))["text"], ""
    )


def _read_blocks(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read files as blocks of decoded `text`. A block is a range of consecutive lines within one input split."""
    lines = spark.read.text([*map(literal_path, paths)], lineSep="\n").select(
        normalize_file_uri(F.col("_metadata.file_path")).alias("large_path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
        F.concat("value", F.lit("\n")).alias("text"),
    )
    block_id = F.struct("split", F.expr(f"line div {BLOCK_LINES} AS run")).alias(
        "block"
    )
    blocks = lines.groupBy("large_path", block_id).agg(
        _concat_ordered_text("line").alias("text")
    )
    return materialize(
        blocks.withColumn("text", decode(F.col("text"))), "feed-blocks", BLOCKS_PER_FILE
    )


def _find_block_boundaries(blocks: DataFrame) -> DataFrame:
    """Find where each block's first record starts (`own_from`) and the block where the previous one started (`owner`).

    `own_from` is null if the block lies entirely within one record. `header` is the file's header line, set on every
    block after the first.
    """
    text = F.col("text")
    quoted_text = F.concat(F.lit('"'), "text")
    transitions = blocks.select(
        "large_path",
        "block",
        ends_in_quotes(text).alias("opens"),
        ends_in_quotes(quoted_text).alias("stays_open"),
        F.length(first_line(quoted_text)).alias("closed_at"),
        F.when(F.col("block.split") == 0, first_line(text)).alias("header"),
    )
    # A block that ends in the same quote state for both initial states resets the state.
    # After that, every block that opens a quote toggles it.
    with_flips = transitions.withColumn(
        "flips", F.count_if("opens").over(_preceding_rows_window("block"))
    )
    flips_at_reset = F.max(
        F.when(F.col("opens") == F.col("stays_open"), F.col("flips"))
    ).over(_preceding_rows_window("block"))
    in_quotes = (F.col("flips") - F.zeroifnull(flips_at_reset)) % 2 == 1
    boundaries = with_flips.withColumn(
        "own_from", F.when(in_quotes, F.nullif("closed_at", F.lit(0))).otherwise(1)
    )
    return boundaries.select(
        "large_path",
        "block",
        "own_from",
        F.max(F.when(F.isnotnull("own_from"), F.col("block")))
        .over(_preceding_rows_window("block"))
        .alias("owner"),
        F.first("header").over(_preceding_rows_window("block")).alias("header"),
    )


def _assemble_parts(blocks: DataFrame) -> DataFrame:
    """Assemble blocks into one row per `part`, whose `content` is the file's header followed by complete records."""
    joined = blocks.join(
        materialize(_find_block_boundaries(blocks), "block-borders"),
        ["large_path", "block"],
        "left",
    )
    continuation = F.coalesce(F.left("text", F.col("own_from") - 1), "text")
    part_text = F.concat(null_as_empty(F.col("header")), F.substr("text", "own_from"))
    stacked = F.stack(F.lit(2), "owner", continuation, "block", part_text).alias(
        "part", "text"
    )
    fragments = joined.select("large_path", "block", stacked).dropna()
    return fragments.groupBy("large_path", "part").agg(
        _concat_ordered_text("block").alias("content")
    )


def split_large_files(files: DataFrame) -> DataFrame:
    """Expand each file that has a `large_path` instead of content into one row per part. Other files stay whole.

    `records_before` counts the records in the preceding parts of the same file.
    """
    unsplit_files = files.withColumn("records_before", F.lit(0).cast("long"))
    if "large_path" not in files.columns:
        return unsplit_files
    large_files = files.filter(F.isnotnull("large_path")).drop("content")
    paths = [
        row.large_path for row in large_files.select("large_path").distinct().collect()
    ]
    if not paths:
        return unsplit_files

    record_count = F.size(filter_record_lines(split_lines(F.col("content"))))
    with_counts = _assemble_parts(_read_blocks(files.sparkSession, paths)).withColumn(
        "records", record_count
    )
    parts = materialize(with_counts, "feed-parts", BLOCKS_PER_FILE)
    offset = F.zeroifnull(F.sum("records").over(_preceding_rows_window("part"))).alias(
        "records_before"
    )
    part_metadata = salted_join(
        parts.select("large_path", "part", offset),
        large_files,
        ["large_path"],
        spread_by="part",
    )
    enriched = parts.join(
        materialize(part_metadata, "part-offsets"), ["large_path", "part"], "left"
    )
    # Spark's text reader strips the byte order mark. Restore it to match files that are read whole.
    bom = F.when(F.col("marked"), "\N{BYTE ORDER MARK}")
    part_files = enriched.withColumn(
        "content", F.concat_ws("", bom, "content").cast("binary")
    ).select(*unsplit_files.columns)
    return unsplit_files.filter(F.isnull("large_path")).union(part_files)
