from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from hearthline.jobs.migrate import copy_tables
from hearthline.schemas import SCHEMAS
from hearthline.sources.database import Database
from hearthline.sources.scratch import materialize, get_scratch_root, temporary_scratch
from hearthline.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    at,
    data_folder,
    create_dataframe,
    collect_rows,
    values,
)


def _notes(spark, *ids: int):
    return create_dataframe(
        spark, "crm_notes", [{"id": note_id, "content": "text"} for note_id in ids]
    )


@pytest.mark.parametrize("name", SCHEMAS)
def test_declared_schemas_match_stored_tables(spark, name):
    assert (
        spark.read.parquet(f"{data_folder('sf0.001')}/{name}.parquet").schema
        == SCHEMAS[name]
    )


def test_read_returns_latest_overwrite_and_subsequent_appends(spark, warehouse_of):
    table = warehouse_of(crm_notes=[{"id": 1}]).table("crm_notes")
    table.append(_notes(spark, 2))
    assert values(table.read(), "id") == [1, 2]
    table.replace(table.read().filter("id = 2"), "cleanup")
    table.append(_notes(spark, 3))
    assert values(table.read(), "id") == [2, 3]
    assert values(table.read(before="cleanup"), "id") == [1, 2]
    assert table.superseded_files() == [f"{table.writes()[0].path}/*.parquet"]


def test_append_is_idempotent_per_label(spark, warehouse_of):
    table = warehouse_of().table("crm_notes")
    table.append(_notes(spark, 1), "batch-0")
    assert (
        values(table.append(_notes(spark, 2), "batch-0"), "id")
        == values(table.read(), "id")
        == [1]
    )


def test_failed_write_leaves_table_unchanged(spark, warehouse_of):
    table = warehouse_of(crm_notes=[{"id": 1}]).table("crm_notes")
    failing_df = spark.range(4, numPartitions=4).withColumn(
        "content", F.when(F.col("id") == 3, F.raise_error("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(
            failing_df.withColumn("content", F.col("content").cast("string")), "nightly"
        )
    assert values(table.read(), "id") == [1]
    table.replace(_notes(spark, 5), "nightly")
    assert values(table.read(), "id") == [5]


def test_materialize_writes_to_checkpoint_directory(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3), "x").inputFiles()
    )


def test_temporary_scratch_deletes_only_its_own_files(spark):
    before_df = materialize(spark.range(3), "earlier")
    with temporary_scratch():
        assert materialize(before_df, "inside").count() == 3
    after_df = materialize(before_df, "later")
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).rglob("inside-*"))
    assert before_df.count() == after_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_root_requires_checkpoint_directory_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(session)


def test_copy_tables_resumes_partial_copy_without_overwriting(spark, warehouse_of):
    links = [
        {"contact_id": 1, "neighborhood_id": neighborhood_id, "created_at": at(0)}
        for neighborhood_id in (1, 2)
    ]
    source = warehouse_of(
        crm_notes=[{"id": 1}, {"id": 2, "content": " é\n"}],
        crm_contact_neighborhoods=links,
    )
    source.table("settings").replace(
        spark.sql("SELECT 1 AS id, map('theme', 'dark') AS choices")
    )
    target = Warehouse.scratch(spark)
    target.table("crm_notes").append(_notes(spark, 1, 9))
    keys = {
        "crm_notes": ["id"],
        "crm_contact_neighborhoods": ["contact_id", "neighborhood_id"],
        "settings": ["id"],
    }

    report_df = copy_tables(source, target, keys)
    assert values(report_df, *report_df.columns) == [
        ("crm_contact_neighborhoods", 2, 2, 2, 0),
        ("crm_notes", 2, 1, 3, 1),
        ("settings", 1, 1, 1, 0),
    ]
    assert values(copy_tables(source, target, keys), "inserted_rows") == [0, 0, 0]
    assert values(target.table("crm_notes").read(), "id", "content") == [
        (1, "text"),
        (2, " é\n"),
        (9, "text"),
    ]
    assert values(target.table("settings").read(), "choices") == ['{"theme":"dark"}']


def test_jdbc_round_trip_preserves_rows(spark, tmp_path):
    keys = {"crm_contacts": ["id"]}
    source = Warehouse.scratch(spark, data_folder("sf0.001"))
    target = Warehouse.scratch(spark)
    # Derby runs embedded in the test JVM and does not open a port.
    database = Database(
        spark, f"jdbc:derby:memory:{tmp_path.name};create=true", connections=2
    )
    assert values(copy_tables(source, database, keys), "differing_rows") == [0]
    assert values(copy_tables(source, database, keys), "inserted_rows") == [0]
    copy_tables(database, target, keys)
    assert_same_rows(
        collect_rows(target.table("crm_contacts").read()),
        collect_rows(source.table("crm_contacts").read()),
    )


@pytest.mark.parametrize(
    "key",
    [
        ["if(id < 390, id, id * 1000000000000) AS sparse"],
        [
            "concat(element_at(array('é', 'O', 'o'), int(id % 3) + 1), chr(39), ' -- ', id) AS name"
        ],
        ["if(id < 300, 7, id) AS hot", "if(id % 100 = 0, NULL, id) AS rest"],
    ],
    ids=["sparse", "text", "hot first column and nulls"],
)
def test_jdbc_read_partitions_are_balanced_for_any_key_distribution(
    spark, tmp_path, key
):
    source_df = spark.range(400).selectExpr(*key, "id AS payload")
    # Derby runs embedded in the test JVM and does not open a port.
    url = f"jdbc:derby:memory:{tmp_path.name};create=true"
    database = Database(
        spark, url, keys={"keyed": source_df.columns[:-1]}, connections=4
    )
    table = database.table("keyed")
    table.create(source_df)
    assert table.read().isEmpty()
    table.append(source_df)
    result_df = table.read()
    assert_same_rows(collect_rows(result_df), collect_rows(source_df))
    partition_sizes = values(result_df.groupBy(F.spark_partition_id()).count(), "count")
    assert (
        len(partition_sizes) == 4 and max(partition_sizes) - min(partition_sizes) <= 4
    )
