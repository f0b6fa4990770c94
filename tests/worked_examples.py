"""Small input tables and hand-computed expected results for each query. All data is synthetic."""

import json
import math
from hashlib import md5
from typing import NamedTuple

from hearthline.plans.site import FEATURED_AGENT
from tests.support import at, feed_file, listing, request

AGENT, AGENT_NAME = FEATURED_AGENT


class Example(NamedTuple):
    """Input tables and expected results per query: the names of the columns to compare, followed by the rows."""

    tables: dict[str, list[dict]]
    results: dict[str, list]


def _rows(columns: str, *rows: tuple, **defaults: object) -> list[dict]:
    return [defaults | dict(zip(columns.split(), row)) for row in rows]


_FIRST_COLUMNS = {
    "listprice": "300000",
    "listingstatus": "ACT",
    "city": "101",
    "streetname": "Quillon Street",
}
_NESTED_DOCUMENT = {
    **{
        "ListPrice": "300000",
        "City": "101",
        "StateOrProvince": "MA",
        "StreetName": "Quillon Street",
    },
    **{"BedroomsTotal": "3", "BathroomsTotalInteger": "2", "ListingStatus": "ACT"},
    "_raw_data": {
        **{
            "LIST_AGENT": AGENT,
            "CITY": "Velmont",
            "LIST_PRICE": "300000",
            "PROPERTY_TYPE": "SF",
        },
        **{"STREET_NAME": "Quillon Street", "STREET_NUMBER": "27", "STATE": None},
    },
}
_FLAT_DOCUMENT = {
    **{
        "ListPrice": " 400000 ",
        "City": "210",
        "StateOrProvince": "MA",
        "BedroomsTotal": "3+",
        "ListingStatus": "ACT",
    },
    **{
        "LIST_AGENT": AGENT,
        "NO_BEDROOMS": "2",
        "NO_FULL_BATHS": "1",
        "LIST_PRICE": None,
        "MLS_NUMBER": "m",
    },
}
_MANUAL_DOCUMENT = {
    **{
        "ListPrice": "6500",
        "City": "Velm 10",
        "StateOrProvince": "MA",
        "StreetName": "QUILLON way",
    },
    **{
        "ListingStatus": "SLD",
        "MLS_NUMBER": "m",
        "PublicRemarks": f"Ask {AGENT} about Tarnwood",
    },
}
_RETIRED_DOCUMENT = {
    **{
        "ListPrice": "250000",
        "City": "velmar",
        "BedroomsTotal": "3",
        "ListingStatus": "ACT",
    },
    "_raw_data": {
        "STREET_NAME": "Elmwood",
        "LIST_AGENT": AGENT.lower(),
        "MLS_NUMBER": "m",
    },
}
_KEYS_BY_COUNT = (
    "City ListPrice ListingStatus StateOrProvince BedroomsTotal MLS_NUMBER StreetName"
    " BathroomsTotalInteger LIST_AGENT LIST_PRICE NO_BEDROOMS NO_FULL_BATHS PublicRemarks _raw_data"
).split()


def _pagination_listing(row_id: int) -> dict:
    document = {
        "City": "1",
        "StateOrProvince": "MA",
        "ListPrice": "0" if row_id > 50 else "Call",
    }
    agent_fields = {"LIST_AGENT": AGENT} if row_id == 102 else {}
    return listing(
        row_id,
        str(row_id),
        document | agent_fields,
        listingstatus="ACT" if row_id % 2 else "SOLD",
    )


# All rows share a timestamp, even IDs are sold, IDs above 50 have a numeric price, and the last row is pinned.
PAGINATION_EXAMPLE = Example(
    {"listings": [*map(_pagination_listing, range(103))]},
    {
        "search_priced_listings": ["position id", (51, 101), (52, 102)],
        "page_status_split": [
            "page_limit side column_status row_count",
            *[
                (100, "inside", "SOLD", 51),
                (100, "inside", "ACT", 49),
                (100, "beyond", "SOLD", 1),
            ],
            *[
                (100, "beyond", "ACT", 2),
                (25_000, "inside", "SOLD", 52),
                (25_000, "inside", "ACT", 51),
            ],
        ],
        "sold_rank_buckets": [
            "rank_over page_limit within_limit beyond_limit",
            *[
                ("sold", 50, 50, 2),
                ("all", 50, 26, 26),
                ("sold", 25_000, 52, 0),
                ("all", 25_000, 52, 0),
            ],
        ],
    },
)

_HEADER = "LIST_NO|STATUS|LIST_PRICE|NO_BEDROOMS\n"
_CONDOS = _HEADER + "c|ACT|200000|2"

FEED_DROPS_EXAMPLE = Example(
    {
        "feed_files": [
            feed_file(1, 1, "sf", _HEADER + "a|NEW|$1|3|surplus\n|ACT\na|ACT|100000|3"),
            feed_file(2, 1, "cc", _CONDOS),
            feed_file(3, 2, "sf", _HEADER + 'a|ACT|"150000"|3\nd|ACT|400001|3'),
            feed_file(4, 2, "rn", None),
        ],
        "file_ledger": [
            {"file_name": "idx_cc_a.txt", "hash": md5(_CONDOS.encode()).hexdigest()}
        ],
        "listings": [
            listing(
                row_id,
                key,
                {
                    "_file_source": f"idx_{feed_type}_a.txt",
                    "ListPrice": "200000 ",
                    "ListingStatus": "ACT",
                },
            )
            for row_id, key, feed_type in [
                (1, "a", "sf"),
                (2, "b", "sf"),
                (3, "c", "cc"),
                (4, "r", "rn"),
            ]
        ],
    },
    {
        "read_feed_files": [
            "file_id record_no list_no list_price",
            *[
                (1, 1, "a", "$1"),
                (1, 2, "", None),
                (1, 3, "a", "100000"),
                (2, 1, "c", "200000"),
            ],
            *[(3, 1, "a", "150000"), (3, 2, "d", "400001")],
        ],
        "feed_quality_report": [
            "file_id state records short_records long_records keyless repeats bad_prices",
            *[(1, "ok", 3, 1, 1, 1, 1, 1), (2, "ok", 1, 0, 0, 0, 0, 0)],
            *[(3, "ok", 2, 0, 0, 0, 0, 0), (4, "failed", 0, 0, 0, 0, 0, 0)],
        ],
        "failed_download_report": [
            "landed_at file_name problem last_good_at failed_drops live_listings",
            *[
                (at(2), "idx_cc_a.txt", "missing", at(1), 1, 1),
                (at(2), "idx_rn_a.txt", "unreadable", None, 1, 1),
            ],
        ],
        "refresh_file_ledger": [
            "file_name state",
            ("idx_sf_a.txt", "new"),
            ("idx_cc_a.txt", "unchanged"),
        ],
        "full_load_listings": [
            "listing_key outcome listprice",
            *[
                ("a", "updated", "150000"),
                ("b", "untouched", None),
                ("c", "updated", "200000"),
            ],
            *[("d", "created", "400001"), ("r", "untouched", None)],
        ],
        "sync_feed_drop": [
            "listing_key outcome listprice updated_at",
            *[("a", "updated", "100000", at(1)), ("b", "marked_sold", None, at(1))],
            *[("c", "untouched", None, at(-1)), ("r", "untouched", None, at(-1))],
        ],
        "snapshot_change_set": [
            "listing_key change",
            *zip("abcdr", ["update", "vanished", "unchanged", "create", "vanished"]),
        ],
        "reconcile_listings": [
            "listing_key outcome",
            *zip(
                "abcdr", ["updated", "marked_sold", "untouched", "created", "untouched"]
            ),
        ],
        "load_then_search": [
            "position listing_key updated_at",
            (1, "a", at(2)),
            (2, "c", at(1)),
        ],
    },
)

_WEEKS = [at(-24 * 21), at(-24 * 14), at(-24 * 7)]

_LATITUDES = {
    "home": "1",
    "near": "1.01",
    "nearer": "0.999",
    "far": "1.05",
    "free": "1",
    "outside": "3",
}
_SQUARE = json.dumps(
    {"type": "Polygon", "coordinates": [[[0, 0], [2, 0], [2, 1.02], [0, 1.02], [0, 0]]]}
)
_CONTACT_COLUMNS = (
    "id first_name last_name full_name primary_personal_phone notes custom_tags"
)

# Job a fails twice around the daily reset and recovers. Job b has 52 runs, of which only the first is slow.
SYNC_JOBS_EXAMPLE = Example(
    {
        "sync_runs": _rows(
            "run_id job started_at duration status error",
            *[
                (1, "a", at(0), 2.0, "success", None),
                (2, "a", at(1), 9.0, "failed", "x"),
            ],
            *[
                (3, "a", at(2), 9.0, "failed", "y"),
                (4, "a", at(2), 4.0, "success", None),
            ],
            *(
                (100 + run, "b", at(1), 1.0 if run else 51.0, "success", None)
                for run in range(52)
            ),
        )
    },
    {
        "run_stats": [
            "job total_runs failed_runs last_success last_failure last_status errors_since_reset",
            *[
                ("a", 4, 2, at(2), at(2), "success", 1),
                ("b", 52, 0, at(1), None, "success", 0),
            ],
        ],
        "rolling_run_duration": [
            "run_id successes average_duration",
            *[(1, 1, 2.0), (4, 2, 3.0), (150, 50, 1.0), (151, 50, 1.0)],
            *(
                (99 + run_count, run_count, 1 + 50 / run_count)
                for run_count in range(1, 51)
            ),
        ],
        "recent_runs": [
            "position run_id",
            *enumerate([1, 2, 3, 4], 1),
            *enumerate(range(142, 152), 1),
        ],
        "run_failure_streaks": [
            "first_run_id failures last_error recovered_at",
            (2, 2, "y", at(2)),
        ],
        "stream_run_health": [
            "job day_start runs errors mean_duration last_status",
            *[("a", at(-22), 2, 1, 2.0, "failed"), ("a", at(2), 2, 1, 4.0, "success")],
            ("b", at(-22), 52, 0, 102 / 52, "success"),
        ],
    },
)

# The hourly job starts just within the grace period, then just outside it, and then misses three scheduled runs.
# Run 5 ends as run 7 starts. Runs 7 and 8 start together, and the last job's invalid durations are treated as 0.
BROKEN_SCHEDULE_EXAMPLE = Example(
    {
        "sync_runs": _rows(
            "run_id job started_at duration",
            *[(1, "sync_a", at(0), 1.0), (2, "sync_a", at(3_900 / 3_600), 1.0)],
            (3, "sync_a", at(7_800.5 / 3_600), 1e300),
            *[
                (4, "sync_a", at(6), 1.0),
                (5, "Sync_b", at(0), 36_000.0),
                (6, "Sync_b", at(9), 3_600.000_000_6),
            ],
            *[
                (8, "Sync_b", at(10), 0.0),
                (7, "Sync_b", at(10), 1.0),
                (9, "cleanup_a", at(0), math.inf),
            ],
            *[
                (10, "cleanup_a", at(0), math.nan),
                (11, "cleanup_a", at(0), -5.0),
                (12, "cleanup_a", at(49), 1.0),
            ],
            status="success",
        ),
        "api_requests": [
            request(seq, "contact_get") for seq in (65, 1, 3, 62, 63, 64, 2, 7)
        ],
    },
    {
        "run_schedule_audit": [
            "run_id previous_run_id gap_seconds missed_runs still_running",
            *[
                (3, 2, 3_900.5, 1, 0),
                (4, 3, 13_799.5, 3, 1),
                (6, 5, 32_400.0, 0, 1),
                (7, 6, 3_600.0, 0, 1),
            ],
            *[(8, 7, 0.0, 0, 2), (12, 11, 176_400.0, 2, 0)],
        ],
        "request_log_coverage": [
            "first_seq last_seq requests",
            (1, 3, 3),
            (7, 7, 1),
            (62, 65, 4),
        ],
    },
)

LISTING_EDITS_EXAMPLE = Example(
    {
        "listings": [
            listing(row_id, f"k{row_id}", {"City": "Tarnwood" if row_id < 3 else "Elm"})
            for row_id in range(1, 21)
        ],
        "api_requests": [
            request(1, "listing_put", {"ListingKey": "k1", "City": "Elm"}),
            request(
                2, "listing_put", {"ListingKey": "k5", "StreetName": "Quillon Street"}
            ),
            request(3, "listing_put", {"ListingKey": "own-1", "City": "tarnwood"}),
        ],
    },
    {
        "refreshed_document_search": [
            "id listing_key has_street has_word",
            *[
                (2, "k2", False, True),
                (5, "k5", True, False),
                (None, "own-1", False, True),
            ],
        ]
    },
)
