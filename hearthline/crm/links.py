"""Apply requests to the links between contacts and neighborhoods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.crm.requests import (
    ApplyResult,
    accepted,
    is_action,
    parse_requests,
    get_rejected_requests,
    sent,
    validate,
)
from hearthline.functions.text import null_as_false
from hearthline.operators.joins import salted_join
from hearthline.operators.windows import add_lag_column
from hearthline.sources.scratch import materialize

ADD, REMOVE = "link_add", "link_remove"

_LINK_KEY = ["contact_id", "neighborhood_id"]


def _build_link_history(links: DataFrame, validated: DataFrame) -> DataFrame:
    """Build each (contact, neighborhood) pair's history: the existing link (null `seq`), followed by its requests.

    `was_linked` and `linked` indicate whether the link exists before and after each entry.
    """
    is_primary = sent("is_primary", absent="false").try_cast("boolean")
    changes = accepted(validated, ADD, REMOVE).select(
        *_LINK_KEY,
        F.when(is_action(ADD), is_primary).alias("is_primary"),
        F.col("received_at").alias("created_at"),
        is_action(ADD).alias("linked"),
        "seq",
    )
    history = links.withColumn("linked", F.lit(True)).unionByName(
        changes, allowMissingColumns=True
    )
    return add_lag_column(history, _LINK_KEY, ["seq"], "linked", "was_linked").fillna(
        {"was_linked": False}
    )


def assign_neighborhoods(links: DataFrame, requests: DataFrame) -> ApplyResult:
    """Add and remove links as if sequentially in `seq` order. A new primary link demotes the contact's other links.

    A pair's latest history entry determines whether it is linked, and `created_at` comes from its latest transition
    from unlinked to linked. It keeps its latest `is_primary` value unless the contact later made another link primary.
    """
    validated = validate(
        parse_requests(requests, [ADD, REMOVE]),
        bad_body=is_action(ADD) & F.isnull("fields"),
        no_target=is_action(ADD)
        & (F.isnull("contact_id") | (F.zeroifnull("neighborhood_id") == 0)),
    )
    history = materialize(_build_link_history(links, validated), "link-steps")
    linked = F.col("linked")
    was_linked = F.col("was_linked")
    seq = F.col("seq")

    link_states = history.groupBy(*_LINK_KEY).agg(
        F.max(F.struct(seq, linked, "is_primary")).alias("last"),
        F.max(F.when(linked & ~was_linked, F.struct(seq, "created_at")))[
            "created_at"
        ].alias("created_at"),
    )
    promotions = history.filter(F.col("is_primary") & seq.isNotNull())
    latest_promotions = promotions.groupBy("contact_id").agg(
        F.max(seq).alias("promoted_by")
    )
    is_demoted = F.isnotnull("promoted_by") & ~null_as_false(
        F.col("last.seq") >= F.col("promoted_by")
    )
    result = salted_join(
        link_states.filter("last.linked"),
        latest_promotions,
        ["contact_id"],
        spread_by="neighborhood_id",
    ).select(
        *_LINK_KEY,
        F.when(is_demoted, False)
        .otherwise(F.col("last.is_primary"))
        .alias("is_primary"),
        "created_at",
    )

    unmatched_removals = history.filter(~linked & ~was_linked).select(
        seq, F.lit("not_found").alias("outcome")
    )
    outcomes = validated.join(unmatched_removals, "seq", "left").withColumn(
        "reason", F.coalesce("reason", "outcome")
    )
    return ApplyResult(result, get_rejected_requests(outcomes))
