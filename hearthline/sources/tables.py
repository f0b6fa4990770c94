"""Read tables from a data directory containing one `<name>.parquet` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthline.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream using its declared schema, picking up new files as they are added."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a single-file path but accepts a glob that matches one file.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from joins and unions."""
    return (
        spark.range(1)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )
