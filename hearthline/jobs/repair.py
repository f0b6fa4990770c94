"""Repair jobs: deduplicate listings, backfill stale columns, remove orphaned rows and merge duplicate contacts."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.crm import merging
from hearthline.crm.quality import filter_valid_references, clean_links
from hearthline.listings.documents import promote_fields
from hearthline.listings.duplicates import (
    check_unique,
    dedup_latest,
    dedup_latest_with_ties,
    dedup_max_id,
)
from hearthline.operators.rows import union_with_source
from hearthline.session import run_concurrently
from hearthline.sources.scratch import materialize, temporary_scratch
from hearthline.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)


class RepairReport(NamedTuple):
    """Repair result: the retained rows, the initial duplicate statistics, and row counts before and after."""

    listings: DataFrame
    repeated_keys: int
    surplus_rows: int
    rows_before: int
    rows_after: int

    @property
    def removed(self) -> int:
        """The number of rows removed by the repair."""
        return self.rows_before - self.rows_after


def _compute_duplicate_stats(listings: DataFrame) -> tuple[int, int, int]:
    agg_exprs = (
        F.count_if(F.col("count") > 1),
        F.count("*"),
        F.zeroifnull(F.sum("count")),
    )
    dup_key_count, key_count, row_count = (
        listings.groupBy("listing_key").count().agg(*agg_exprs).first()
    )
    log.info(
        "Of %d rows, %d are surplus copies of %d repeated keys.",
        row_count,
        row_count - key_count,
        dup_key_count,
    )
    return dup_key_count, row_count - key_count, row_count


def _build_report(
    deduped: DataFrame, stats_before: tuple[int, int, int]
) -> RepairReport:
    report = RepairReport(deduped, *stats_before, deduped.count())
    log.info(
        "The repair keeps %d of %d rows and removes %d.",
        report.rows_after,
        report.rows_before,
        report.removed,
    )
    return report


def _rewrite_table(table: Table, df: DataFrame) -> DataFrame:
    """Overwrite a table, deriving the files' key ranges from its existing keys. `df` must not contain new keys."""
    return table.ranged_like(table.read()).replace(df)


def keep_newest(warehouse: Warehouse) -> RepairReport:
    """Deduplicate to one latest row per key. Raise DuplicateKeyError if the written table still has duplicate keys."""
    table = warehouse.table("listings")
    stats_before = _compute_duplicate_stats(table.read())
    return _build_report(
        check_unique(_rewrite_table(table, dedup_latest(table.read()))), stats_before
    )


def keep_last_inserted(warehouse: Warehouse) -> RepairReport:
    """Deduplicate listings, keeping the row with the highest id per key."""
    table = warehouse.table("listings")
    stats_before = _compute_duplicate_stats(table.read())
    return _build_report(
        _rewrite_table(table, dedup_max_id(table.read())), stats_before
    )


def prune_superseded(warehouse: Warehouse, dry_run: bool = False) -> RepairReport:
    """Remove only rows superseded by a strictly newer row with the same key. A dry run reports without writing."""
    table = warehouse.table("listings")
    stats_before = _compute_duplicate_stats(table.read())
    deduped = dedup_latest_with_ties(table.read())
    return _build_report(
        deduped if dry_run else _rewrite_table(table, deduped), stats_before
    )


def backfill_columns(warehouse: Warehouse) -> DataFrame:
    """Recompute the promoted columns from the documents, leaving the documents and `updated_at` unchanged."""
    table = warehouse.table("listings")
    return _rewrite_table(table, promote_fields(table.read()))


def remove_orphans(warehouse: Warehouse) -> DataFrame:
    """Remove rows that reference deleted contacts or neighborhoods, and enforce at most one primary link per contact.

    Returns one row per table with counts of the rows kept, removed and demoted.
    """
    contacts, neighborhoods = (
        warehouse.table(name).read() for name in ("crm_contacts", "crm_neighborhoods")
    )
    reports = {}
    for name in ("crm_contact_neighborhoods", "crm_timeline_events", "crm_tasks"):
        table = warehouse.table(name)
        current = table.read()
        if name == "crm_contact_neighborhoods":
            written = table.replace(clean_links(current, contacts, neighborhoods))
        else:
            written = table.replace(
                filter_valid_references(current, "contact_id", contacts)
            ).withColumn("demoted", F.lit(False))
        reports[name] = written.agg(
            F.count("*").alias("kept"),
            (current.count() - F.count("*")).alias("removed"),
            F.count_if("demoted").alias("demoted"),
        )
    return union_with_source("table_name", reports)


class DanglingReferenceError(RuntimeError):
    """Raised when a table still references a contact that is about to be removed."""


@temporary_scratch()
def merge_contacts(warehouse: Warehouse) -> DataFrame:
    """Merge duplicate contacts, reassign their links, events and tasks, and return the survivors with their `members`.

    Removed contacts are archived unchanged in merged_contacts, along with their `survivor_id`.
    The contacts table is written last, so a retry before that finds the same clusters. The other steps are idempotent.
    """
    contacts = warehouse.table("crm_contacts")
    archive = warehouse.table("merged_contacts")
    current = contacts.read()
    members = materialize(merging.get_cluster_members(current), "members")
    survivor_mapping = merging.get_survivor_mapping(members)

    def remap_references(
        name: str, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        table = warehouse.table(name)
        written = table.replace(merge_fn(table.read(), members))
        if (
            not written.select("contact_id")
            .distinct()
            .join(survivor_mapping, "contact_id", "left_semi")
            .isEmpty()
        ):
            raise DanglingReferenceError(
                f"The table {name} still points to a merged contact."
            )

    removed = current.join(survivor_mapping.withColumnRenamed("contact_id", "id"), "id")
    run_concurrently(
        warehouse.spark,
        lambda: archive.append(removed.subtract(archive.read(like=removed))),
        lambda: remap_references("crm_contact_neighborhoods", merging.merged_links),
        lambda: remap_references("crm_timeline_events", merging.repointed),
        lambda: remap_references("crm_tasks", merging.repointed),
    )
    return contacts.replace(merging.merged_contacts(current, members))
