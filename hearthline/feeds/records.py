"""Parse pipe-delimited feed files into records, using each file's own header and reading every field as a string.

Spark's CSV reader is unsuitable: it applies one header to all files, and it cannot distinguish an empty field from
one missing from a short record. Instead, each file is split into lines in the task that reads it. The lines are then
repartitioned in chunks, so that downstream processing of a very large file is distributed across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.feeds.downloads import feed_order
from hearthline.feeds.parts import split_large_files
from hearthline.feeds.syntax import (
    decode,
    filter_record_lines,
    split_fields,
    split_lines,
)
from hearthline.functions.text import non_empty
from hearthline.operators.rows import with_columns_once, first_per_key, last_per_key
from hearthline.schemas import KEY_FIELD

RECORDS_PER_CHUNK = 500


def _disambiguate_header_names(names: Column) -> Column:
    """Make header names unique for use as map keys by suffixing all but the last duplicate with their position."""

    def suffix_if_duplicate(name: Column, index: Column) -> Column:
        has_later_duplicate = F.array_contains(
            F.slice(names, index + 2, F.size(names)), name
        )
        return F.when(has_later_duplicate, F.concat_ws("|", name, index + 1)).otherwise(
            name
        )

    return F.when(F.size(F.array_distinct(names)) == F.size(names), names).otherwise(
        F.transform(names, suffix_if_duplicate)
    )


def _split_into_chunks(lines: Column) -> Column:
    """Split an array into consecutive chunks (null if empty). Avoids slice(), which copies the full array per chunk."""
    last_index = F.size(lines) - 1

    def build_chunk(start: Column) -> Column:
        return F.transform(
            F.sequence(start, F.least(start + RECORDS_PER_CHUNK - 1, last_index)),
            lambda i: lines[i],
        )

    return F.when(
        last_index >= 0,
        F.transform(
            F.sequence(F.lit(0), last_index, F.lit(RECORDS_PER_CHUNK)), build_chunk
        ),
    )


def split_header_and_body(files: DataFrame) -> DataFrame:
    """Replace each file's content with two arrays: `header` (field names) and `body` (raw record lines)."""
    lines = F.col("lines")
    lines_df = with_columns_once(files, lines=split_lines(decode(F.col("content"))))
    parsed_df = with_columns_once(
        lines_df, header=split_fields(lines[0]), body=filter_record_lines(lines)
    )
    return parsed_df.withColumn(
        "header", _disambiguate_header_names(F.col("header"))
    ).drop("content", "lines")


def scan_files(files: DataFrame, selected_fields: Sequence[str] = ()) -> DataFrame:
    """Parse files like parse_feed_records, but emit one row with a null `record_no` for a file without records."""
    metadata_cols = [name for name in files.columns if name != "content"]
    column_to_field = {"listing_key": KEY_FIELD} | {
        field.lower(): field for field in selected_fields
    }
    lines, body, header, field_indices, values = map(
        F.col, ("lines", "body", "header", "places", "values")
    )

    chunks_df = split_header_and_body(split_large_files(files)).select(
        *metadata_cols,
        "records_before",
        header,
        F.transform(
            F.lit(list(column_to_field.values())),
            lambda name: F.array_position(header, name) - 1,
        ).alias("places"),
        F.posexplode_outer(_split_into_chunks(body)).alias("chunk", "lines"),
    )
    offset = F.col("records_before") + F.col("chunk") * RECORDS_PER_CHUNK
    lines_df = chunks_df.repartition("file_id", offset).select(
        "*", F.posexplode_outer(lines).alias("place", "line")
    )

    padding = F.array_repeat(
        F.lit(None).cast("string"), F.size(header) - F.size(values)
    )
    aligned_values = F.slice(F.concat(values, padding), 1, F.size(header))
    return with_columns_once(
        lines_df.drop("lines"), values=split_fields(F.col("line"))
    ).select(
        *metadata_cols,
        header,
        (offset + F.col("place") + 1).alias("record_no"),
        "line",
        F.size(values).alias("field_count"),
        F.map_from_arrays(
            header,
            F.when(F.size(values) == F.size(header), values).otherwise(aligned_values),
        ).alias("fields"),
        *(
            F.get(values, field_indices[index].cast("int")).alias(name)
            for index, name in enumerate(column_to_field)
        ),
    )


def parse_feed_records(
    files: DataFrame, selected_fields: Sequence[str] = ()
) -> DataFrame:
    """Parse files into one row per record, including duplicates and records without a key.

    Each row has the file's columns except `content`, the file's `header`, `record_no` (1-based), the raw `line`,
    `field_count`, `listing_key`, and `fields`, a map from header name to value. Each of `selected_fields` is also
    returned as a column with a lowercase name, which is much faster than a map lookup.
    Empty fields are '', fields missing from the header or a short record are null, and extra fields are dropped.
    """
    return scan_files(files, selected_fields).filter(F.isnotnull("record_no"))


def parse_keyed_records(
    files: DataFrame, selected_fields: Sequence[str] = ()
) -> DataFrame:
    """Return records with a non-empty key, which are eligible to become listings. Keys are never trimmed."""
    return (
        scan_files(files, selected_fields)
        .filter(non_empty(F.col("listing_key")))
        .drop("header", "line", "field_count")
    )


def dedup_by_position(records: DataFrame, keep: str = "first") -> DataFrame:
    """Keep the 'first' or 'last' record per key in feed order, adding the key's record count as `copies`."""
    select_per_key_fn = {"first": first_per_key, "last": last_per_key}[keep]
    return select_per_key_fn(
        records, ["listing_key"], feed_order(), copies=F.count("*")
    )
