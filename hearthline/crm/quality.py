"""Normalize contact fields, detect duplicate contacts, and audit and remove orphaned records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.functions.contacts import format_phone, full_name, national_number
from hearthline.functions.text import empty_as_null, null_as_false
from hearthline.operators.components import with_clusters
from hearthline.operators.joins import salted_join
from hearthline.operators.rows import union_all

# Dummy value that users enter when a form requires a phone number.
PLACEHOLDER_PHONE = "0000000000"


def clean_contact_fields(contacts: DataFrame) -> DataFrame:
    """Return each contact's normalized phone, rebuilt full name, and whether the stored name was stale."""
    rebuilt_name = full_name(F.col("first_name"), F.col("last_name"))
    return contacts.select(
        "id",
        format_phone(F.col("primary_personal_phone")).alias("phone"),
        rebuilt_name.alias("full_name"),
        (~rebuilt_name.eqNullSafe(F.col("full_name"))).alias("name_changed"),
    )


def find_duplicate_contacts(contacts: DataFrame) -> DataFrame:
    """Cluster contacts into connected components by shared email or phone number.

    `survivor_id` identifies the merge target: the cluster's most recently updated contact.
    """
    email = empty_as_null(F.lower(F.trim("primary_personal_email")))
    phone = F.nullif(
        national_number(F.col("primary_personal_phone")), F.lit(PLACEHOLDER_PHONE)
    )
    match_keys = F.array(
        F.concat(F.lit("email:"), email), F.concat(F.lit("phone:"), phone)
    )
    clustered = with_clusters(
        contacts.select("id", "updated_at", match_keys.alias("tokens")),
        cluster_size=F.count("*"),
        survivor_id=F.max_by("id", F.struct("updated_at", "id")),
    )
    return clustered.drop("updated_at")


def audit_integrity(
    contacts: DataFrame,
    links: DataFrame,
    neighborhoods: DataFrame,
    events: DataFrame,
    tasks: DataFrame,
) -> DataFrame:
    """Count orphaned rows and conflicting primary links by problem type and referenced id."""

    def count_by_ref_id(
        problem: str, df: DataFrame, foreign_key: str = "contact_id"
    ) -> DataFrame:
        counts = df.groupBy(F.col(foreign_key).alias("ref_id")).agg(
            F.count("*").alias("row_count")
        )
        return counts.withColumn("problem", F.lit(problem))

    def find_orphans(counts: list[DataFrame], parent_df: DataFrame) -> DataFrame:
        return union_all(counts).join(
            parent_df.select(F.col("id").alias("ref_id")), "ref_id", "left_anti"
        )

    contact_checks = {
        "link_without_contact": links,
        "event_without_contact": events,
        "task_without_contact": tasks,
    }
    violations = [
        find_orphans(
            [count_by_ref_id(problem, df) for problem, df in contact_checks.items()],
            contacts,
        ),
        find_orphans(
            [count_by_ref_id("link_without_neighborhood", links, "neighborhood_id")],
            neighborhoods,
        ),
        count_by_ref_id("several_primaries", links.filter("is_primary")).filter(
            "row_count > 1"
        ),
    ]
    return union_all(violations).select("problem", "ref_id", "row_count")


def filter_valid_references(
    df: DataFrame, foreign_key: str, parent_df: DataFrame
) -> DataFrame:
    """Return the rows whose `foreign_key` matches an id in `parent_df`."""
    row_key = "id" if "id" in df.columns else F.struct("contact_id", "neighborhood_id")
    parent_ids = parent_df.select(F.col("id").alias(foreign_key))
    return salted_join(
        df, parent_ids, [foreign_key], spread_by=row_key, how="left_semi"
    ).select(*df.columns)


def clean_links(
    links: DataFrame, contacts: DataFrame, neighborhoods: DataFrame
) -> DataFrame:
    """Drop orphaned links and demote all but each contact's latest primary link, flagging changes in `demoted`."""
    valid_links = filter_valid_references(
        filter_valid_references(links, "contact_id", contacts),
        "neighborhood_id",
        neighborhoods,
    )
    latest_primary = F.max_by(
        "neighborhood_id", F.struct("created_at", "neighborhood_id")
    ).alias("chosen")
    primaries = (
        valid_links.filter("is_primary").groupBy("contact_id").agg(latest_primary)
    )
    is_demoted = null_as_false(
        F.col("is_primary") & (F.col("neighborhood_id") != F.col("chosen"))
    )
    flags = {"is_primary": F.col("is_primary") & ~is_demoted, "demoted": is_demoted}
    return (
        salted_join(valid_links, primaries, ["contact_id"], spread_by="neighborhood_id")
        .withColumns(flags)
        .drop("chosen")
    )
