"""Merge each cluster of duplicate contacts into its survivor, the most recently updated member.

The `members` argument holds (contact_id, survivor_id, rank) for every contact in a cluster of two or more.
The survivor has the highest rank.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.crm.contacts import NOTE_SEPARATOR
from hearthline.crm.quality import find_duplicate_contacts
from hearthline.functions.contacts import full_name
from hearthline.functions.ordering import descending_int_key, descending_time_key
from hearthline.functions.text import null_as_false, non_empty
from hearthline.operators.joins import salted_join
from hearthline.operators.windows import concat_text_by_group
from hearthline.sources.scratch import materialize


def get_cluster_members(contacts: DataFrame) -> DataFrame:
    """Return the members of all clusters with two or more contacts."""
    clustered = (
        find_duplicate_contacts(contacts)
        .filter("cluster_size > 1")
        .join(contacts.select("id", "updated_at"), "id")
    )
    return clustered.select(
        F.col("id").alias("contact_id"),
        "survivor_id",
        F.struct("updated_at", "id").alias("rank"),
    )


def get_survivor_mapping(members: DataFrame) -> DataFrame:
    """Return (contact_id, survivor_id) for each duplicate that the merge removes."""
    return members.filter("contact_id != survivor_id").drop("rank")


def _is_populated(column: str) -> Column:
    return non_empty(F.col(column).cast("string"))


def merged_contacts(contacts: DataFrame, members: DataFrame) -> DataFrame:
    """Return the deduplicated contacts, each with its cluster size in `members`.

    A survivor's empty columns are filled from the highest-ranked member with a value, and all members' notes are
    concatenated in descending rank order. The full name is rebuilt if the first or last name was filled in.
    """
    clustered = materialize(
        contacts.join(members.withColumnRenamed("contact_id", "id"), "id"), "members"
    )
    fill_columns = [name for name in contacts.columns if name not in ("id", "notes")]
    best_values = F.struct(
        *(
            F.max_by(name, F.when(_is_populated(name), F.col("rank"))).alias(name)
            for name in fill_columns
        )
    )
    clusters = clustered.groupBy("survivor_id").agg(
        best_values.alias("best"), F.count("*").alias("members")
    )
    sort_keys = [
        F.isnull("updated_at"),
        descending_time_key("updated_at"),
        descending_int_key("id"),
    ]
    member_notes = clustered.filter(_is_populated("notes")).select(
        "survivor_id", "updated_at", "id", F.col("notes").alias("all_notes")
    )
    cluster_notes = concat_text_by_group(
        member_notes, ["survivor_id"], sort_keys, "all_notes", NOTE_SEPARATOR
    )
    survivor_updates = clusters.join(
        cluster_notes, "survivor_id", "left"
    ).withColumnRenamed("survivor_id", "id")

    values = {name: F.coalesce(f"best.{name}", name) for name in fill_columns}
    name_filled = [
        ~_is_populated(name) & F.isnotnull(f"best.{name}")
        for name in ("first_name", "last_name")
    ]
    rebuilt_name = F.when(
        name_filled[0] | name_filled[1],
        full_name(values["first_name"], values["last_name"]),
    )
    values |= {
        "full_name": F.coalesce(rebuilt_name, values["full_name"]),
        "notes": F.coalesce("all_notes", "notes"),
    }
    deduplicated = contacts.join(
        get_survivor_mapping(members).withColumnRenamed("contact_id", "id"),
        "id",
        "left_anti",
    )
    merged = deduplicated.join(survivor_updates, "id", "left").withColumns(values)
    return merged.select(
        *contacts.columns, F.coalesce("members", F.lit(1)).alias("members")
    )


def repointed(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Remap `contact_id` on events or tasks from removed duplicates to their survivors."""
    joined = salted_join(
        rows, get_survivor_mapping(members), ["contact_id"], spread_by="id"
    )
    return joined.withColumn(
        "contact_id", F.coalesce("survivor_id", "contact_id")
    ).select(*rows.columns)


def merged_links(links: DataFrame, members: DataFrame) -> DataFrame:
    """Reassign each cluster's links to its survivor, keeping one per neighborhood and at most one primary.

    The primary link comes from the highest-ranked member that has one. Ties go to the lowest neighborhood id.
    """
    joined = salted_join(links, members, ["contact_id"], spread_by="neighborhood_id")
    priority = F.when(
        F.col("is_primary"),
        F.struct("rank", descending_int_key("neighborhood_id").alias("lowest")),
    )
    grouped = joined.dropna(subset="survivor_id").groupBy(
        F.col("survivor_id").alias("contact_id"), "neighborhood_id"
    )
    survivor_links = materialize(
        grouped.agg(
            F.min("created_at").alias("created_at"), F.max(priority).alias("claim")
        ),
        "links",
    )
    max_priorities = survivor_links.groupBy("contact_id").agg(
        F.max("claim").alias("strongest")
    )
    with_max_priority = salted_join(
        survivor_links, max_priorities, ["contact_id"], spread_by="neighborhood_id"
    )
    merged = with_max_priority.withColumn(
        "is_primary", null_as_false(F.col("claim") == F.col("strongest"))
    )
    return (
        joined.filter(F.isnull("survivor_id"))
        .select(*links.columns)
        .union(merged.select(*links.columns))
    )
