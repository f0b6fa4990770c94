"""Shared steps for applying a log of API requests to a table.

The result is equivalent to applying the requests sequentially in `seq` order, but is computed by aggregation: fields
are last-write-wins, and a delete overrides all earlier updates. Newly created records cannot be targeted by other
requests in the same run, because their ids are not known yet.
"""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.functions.json_text import parse_json_object
from hearthline.functions.text import null_as_false
from hearthline.operators.joins import salted_join
from hearthline.operators.rows import with_columns_once
from hearthline.schemas import SCHEMAS

# HTTP status code that the API returns for each rejection reason.
STATUS_CODES = {
    "no_fields": 400,
    "empty_note": 400,
    "no_target": 400,
    "not_found": 404,
    "out_of_order": 409,
    "bad_body": 422,
    "missing_field": 422,
    "bad_due_date": 422,
}

# No table reaches this id. Reserved ids at or above it are ignored so that outliers cannot make new ids overflow.
_UNREACHABLE_ID = 2**53


class ApplyResult(NamedTuple):
    """The rows produced by applying a request log, and the rejected requests with their `reason` and `code`."""

    rows: DataFrame
    rejected: DataFrame


def parse_requests(requests: DataFrame, actions: Iterable[str]) -> DataFrame:
    """Filter requests by action and parse each body into the `fields` map, which is null if it is not a JSON object."""
    return with_columns_once(
        requests.filter(is_action(*actions)), fields=parse_json_object(F.col("body"))
    )


def is_action(*actions: str) -> Column:
    """Return whether the request's action is one of `actions`."""
    return F.col("action").isin(*actions)


def sent(key: str, absent: str | None = None) -> Column:
    """Return the request body's value for `key`, including an explicit null, or `absent` if the key is missing."""
    value = F.col("fields")[key]
    return (
        value
        if absent is None
        else F.when(F.map_contains_key("fields", key), value).otherwise(absent)
    )


def has_any_field(keys: Iterable[str]) -> Column:
    """Return whether the request body contains any of the keys, even with a null value."""
    return F.arrays_overlap(F.map_keys("fields"), F.lit(list(keys)))


def validate(requests: DataFrame, **error_conditions: Column) -> DataFrame:
    """Add `reason`: the name of the first matching error condition, or null if the request is valid."""
    return requests.withColumn(
        "reason",
        F.coalesce(
            *(F.when(cond, reason) for reason, cond in error_conditions.items())
        ),
    )


def accepted(validated: DataFrame, *actions: str) -> DataFrame:
    """Return the requests with the given actions that passed validation."""
    return validated.filter(is_action(*actions) & F.isnull("reason"))


def get_rejected_requests(validated: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with their original columns, `reason` and status `code`."""
    code = F.coalesce(
        *(
            F.when(F.col("reason") == reason, code)
            for reason, code in STATUS_CODES.items()
        )
    )
    return validated.dropna(subset="reason").select(
        *SCHEMAS["api_requests"].names, "reason", code.alias("code")
    )


def validate_targets(
    requests: DataFrame,
    table: DataFrame,
    target_col: str,
    deletes: Column,
    creates: Column,
) -> DataFrame:
    """Reject otherwise valid requests as 'not_found' if their target is missing or an earlier request deleted it."""
    existing_ids = table.select(
        F.col("id").alias(target_col), F.lit(True).alias("_stored")
    )
    combined = existing_ids.unionByName(
        requests.filter(deletes).select(target_col, "seq"), allowMissingColumns=True
    )
    targets = combined.groupBy(target_col).agg(
        F.bool_or("_stored").alias("_stored"), F.min("seq").alias("_deleted_by")
    )
    target_exists = null_as_false(F.col("_stored")) & ~null_as_false(
        F.col("_deleted_by") < F.col("seq")
    )
    reason = F.coalesce("reason", F.when(~creates & ~target_exists, "not_found"))
    validated = salted_join(
        requests, targets, [target_col], spread_by="seq"
    ).withColumn("reason", reason)
    return validated.select(*requests.columns)


def build_patch(key: str, value: Column | None = None) -> Column:
    """Wrap a column's new value in a struct if the body contains `key`, so that an explicit null clears the column."""
    return F.when(
        F.map_contains_key("fields", key),
        F.struct((sent(key) if value is None else value).alias("value")),
    )


def patch_records(
    table: DataFrame,
    requests: DataFrame,
    target_col: str,
    deletes: Column,
    patches: Mapping[str, Column],
    **aggs: Column,
) -> DataFrame:
    """Apply updates and deletes to their target records. `patches` maps column names to patch expressions.

    Requests are aggregated to one row per target before the join to avoid skew from hot keys.
    Each of `aggs` is computed over a record's requests and added as a column, null for records without requests.
    """
    changes = requests.groupBy(F.col(target_col).alias("id")).agg(
        F.bool_or(deletes).alias("_deleted"),
        *(
            F.max_by(patch, F.when(patch.isNotNull(), F.col("seq"))).alias(
                f"_new_{name}"
            )
            for name, patch in patches.items()
        ),
        *(agg_expr.alias(name) for name, agg_expr in aggs.items()),
    )
    patched_columns = {
        name: F.nvl2(f"_new_{name}", f"_new_{name}.value", name) for name in patches
    }
    remaining = table.join(changes, "id", "left").filter(
        ~null_as_false(F.col("_deleted"))
    )
    return remaining.withColumns(patched_columns).select(*table.columns, *aggs)


def build_new_records(
    table: DataFrame,
    requests: DataFrame,
    reserved: DataFrame | None = None,
    **values: Column,
) -> DataFrame:
    """Build one record per request with the table's schema plus `request_seq`. Unspecified columns are null.

    Generated ids increase with `seq` and exceed those in the table and in the `id` column of `reserved`.
    """
    used_ids = table.select("id")
    if reserved is not None:
        used_ids = used_ids.union(reserved.filter(F.col("id") < _UNREACHABLE_ID))
    max_id = used_ids.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    values["id"] = max_id + F.col("seq") - requests.agg(F.min("seq")).scalar() + 1
    values |= {"created_at": F.col("received_at"), "request_seq": F.col("seq")}
    records = requests.select(*(value.alias(name) for name, value in values.items()))
    return table.limit(0).unionByName(records, allowMissingColumns=True)
