"""Pure Python reference implementations of the batch jobs, processing one file, row or pair at a time."""

import csv
import hashlib
import io
import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby, zip_longest

from hearthline.crm.contacts import CONTACT_FIELDS
from hearthline.schemas import FEED_TYPES


def split_feed(content: bytes | None) -> list[list[str]]:
    """Split a feed file into rows of fields, header first, using the standard library CSV reader."""
    text = (content or b"").decode("utf-8", "ignore").replace("\r\n", "\n")
    return list(csv.reader(io.StringIO(text, newline=""), delimiter="|")) or [[]]


def parse_feed(content: bytes | None) -> list[dict]:
    """Parse a feed file into records keyed by column name."""
    header, *rows = split_feed(content)
    return [
        dict(zip_longest(header, fields[: len(header)])) for fields in rows if fields
    ]


def sort_feed_files(files: list[dict]) -> list[dict]:
    """Sort files by drop, then by processing order within each drop."""
    return sorted(
        files,
        key=lambda f: (
            f["landed_at"],
            FEED_TYPES.index(f["feed_type"]),
            f["file_name"],
            f["file_id"],
        ),
    )


def group_files_by_drop(files: list[dict]) -> list[list[dict]]:
    """Group files by drop, keeping only the latest download of each file name."""
    drops = groupby(sort_feed_files(files), key=lambda file: file["landed_at"])
    return [
        list({file["file_name"]: file for file in drop}.values()) for _, drop in drops
    ]


class SyncedTable:
    """In-memory model of the listings table, updated as files are synced sequentially."""

    def __init__(self, listings: list[dict], ledger: list[dict]):
        self.hashes = {entry["file_name"]: entry["hash"] for entry in ledger}
        self.by_key = defaultdict(list)
        for row in listings:
            document = json.loads(row["data"])
            columns = (
                "listing_key",
                "listprice",
                "streetname",
                "city",
                "listingstatus",
                "updated_at",
            )
            self.by_key[row["listing_key"]].append(
                {name: row[name] for name in columns}
                | {"stored_id": row["id"], "doc_status": document.get("ListingStatus")}
                | {
                    "file_source": document.get("_file_source"),
                    "auto_sold": "auto_marked_sold" in document,
                }
            )

    @property
    def rows(self) -> list[dict]:
        return [row for rows in self.by_key.values() for row in rows]

    def sync(self, files: list[dict]) -> dict:
        """Apply the files of one drop and return the run summary."""
        landed_at = files[0]["landed_at"]
        latest_records = {}
        source_files = set()
        counts = Counter(
            files_processed=0, files_skipped=0, files_failed=0, created=0, updated=0
        )
        for file in files:
            name, content = file["file_name"], file["content"]
            digest = None if content is None else hashlib.md5(content).hexdigest()
            status = (
                "failed"
                if digest is None
                else "skipped" if digest == self.hashes.get(name) else "processed"
            )
            counts[f"files_{status}"] += 1
            if status == "processed":
                self.hashes[name] = digest
                for record in filter(
                    lambda record: record.get("LIST_NO"), parse_feed(content)
                ):
                    latest_records[record["LIST_NO"]] = record | {"file": name}
                    source_files.add(name)

        for key, record in latest_records.items():
            counts["updated" if key in self.by_key else "created"] += 1
            for row in self.by_key.setdefault(
                key, [{"stored_id": None, "listing_key": key}]
            ):
                row.update(
                    listprice=record.get("LIST_PRICE"),
                    streetname=record.get("STREET_NAME"),
                )
                row.update(
                    city=record.get("TOWN_NUM"),
                    listingstatus=record.get("STATUS"),
                    updated_at=landed_at,
                )
                row.update(
                    doc_status=record.get("STATUS"),
                    file_source=record["file"],
                    auto_sold=False,
                )

        sold_keys = set()
        for row in self.rows:
            key = row["listing_key"]
            if (
                row["file_source"] in source_files
                and key is not None
                and key not in latest_records
            ):
                if row["listingstatus"] != "SOLD":
                    row.update(
                        listingstatus="SOLD", auto_sold=True, updated_at=landed_at
                    )
                    sold_keys.add(key)
        return {"landed_at": landed_at, "marked_sold": len(sold_keys), **counts}


def _iter_parsed_requests(
    requests: list[dict], *actions: str
) -> Iterator[tuple[dict, dict | None]]:
    """Yield (request, body) for the given actions in `seq` order. The body is None unless it is a JSON object."""
    for request in sorted(requests, key=lambda request: request["seq"]):
        if request["action"] in actions:
            try:
                body = json.loads(request["body"] or "")
            except json.JSONDecodeError:
                body = None
            yield request, body if isinstance(body, dict) else None


def replay_listings(
    listings: list[dict], ledger: list[dict], files: list[dict], requests: list[dict]
) -> tuple:
    """Replay files and requests one at a time in time order, returning the listings and `listing_get` responses."""
    table = SyncedTable(listings, ledger)
    responses = []
    prices = {row["id"]: json.loads(row["data"]).get("ListPrice") for row in listings}
    for row in table.rows:
        row.update(written_by="stored", doc_price=prices[row["stored_id"]])

    def apply_file(file: dict) -> None:
        previous_updated_at = {id(row): row.pop("updated_at") for row in table.rows}
        table.sync([file])
        for row in table.rows:
            if "updated_at" not in row:
                row["updated_at"] = previous_updated_at[id(row)]
            elif row["auto_sold"]:
                row["written_by"] = "retired"
            else:
                row.update(written_by="feed", doc_price=row["listprice"])

    def apply_request(request: dict, body: dict) -> None:
        key = body.get("ListingKey")
        if request["action"] == "listing_get":
            rows = table.by_key.get(key, []) if key is not None else []
            row = max(
                rows,
                key=lambda r: (r["updated_at"], r["stored_id"]),
                default={"written_by": "not_found"},
            )
            columns = "written_by stored_id listprice listingstatus doc_price file_source updated_at".split()
            responses.append(
                {"seq": request["seq"], "requested_key": key}
                | {name: row.get(name) for name in columns}
            )
        elif key:
            null_row = dict.fromkeys(
                ("stored_id", "listprice", "streetname", "city", "listingstatus")
            )
            for row in table.by_key.setdefault(key, [null_row | {"listing_key": key}]):
                row.update(
                    written_by="put",
                    updated_at=request["received_at"],
                    doc_price=body.get("ListPrice"),
                )
                row.update(
                    doc_status=body.get("ListingStatus"),
                    file_source=body.get("_file_source"),
                )
                row.update(auto_sold="auto_marked_sold" in body)

    events = [
        (file["landed_at"], apply_file, [file]) for file in sort_feed_files(files)
    ]
    for request, body in _iter_parsed_requests(requests, "listing_get", "listing_put"):
        events.append((request["received_at"], apply_request, [request, body or {}]))
    for _, handler, args in sorted(events, key=lambda event: event[0]):
        handler(*args)
    return table, responses


def replay_links(
    stored: list[dict], requests: list[dict]
) -> tuple[list[dict], list[int]]:
    """Replay link requests one at a time, returning the links and the `seq` of each rejected request."""
    links = {(link["contact_id"], link["neighborhood_id"]): link for link in stored}
    rejected_seqs = []
    for request, body in _iter_parsed_requests(requests, "link_add", "link_remove"):
        contact_id, neighborhood_id = link_key = (
            request["contact_id"],
            request["neighborhood_id"],
        )
        if request["action"] == "link_remove" and link_key in links:
            del links[link_key]
        elif (
            request["action"] == "link_add"
            and body is not None
            and contact_id is not None
            and neighborhood_id
        ):
            is_primary = body.get("is_primary", False)
            for link in links.values():
                if is_primary and link["contact_id"] == contact_id:
                    link["is_primary"] = False
            new_link = {
                "contact_id": contact_id,
                "neighborhood_id": neighborhood_id,
                "created_at": request["received_at"],
            }
            links.setdefault(link_key, new_link)["is_primary"] = is_primary
        else:
            rejected_seqs.append(request["seq"])
    return list(links.values()), rejected_seqs


def replay_contacts(
    stored: list[dict], requests: list[dict]
) -> tuple[list[dict], list[int]]:
    """Replay contact updates, notes and deletes, returning the contacts and the `seq` of each rejected request."""
    contacts = {contact["id"]: contact for contact in stored}
    rejected_seqs = []
    for request, body in _iter_parsed_requests(
        requests, "contact_update", "note_add", "contact_delete"
    ):
        contact, action, received_at = (
            contacts.get(request["contact_id"]),
            request["action"],
            request["received_at"],
        )
        fields = {
            key: value for key, value in (body or {}).items() if key in CONTACT_FIELDS
        }
        if contact and action == "contact_delete":
            del contacts[contact["id"]]
        elif contact and action == "contact_update" and fields:
            contact.update(fields, updated_at=received_at)
            if fields.keys() & {"first_name", "last_name"}:
                contact["full_name"] = " ".join(
                    contact[name] or "" for name in ("first_name", "last_name")
                ).strip()
        elif contact and action == "note_add" and (body or {}).get("content"):
            entry = f"[{received_at:%Y-%m-%d %H:%M:%S}] {body['content']}"
            contact.update(
                notes="\n\n".join(filter(None, [contact["notes"], entry])),
                updated_at=received_at,
            )
        else:
            rejected_seqs.append(request["seq"])
    return list(contacts.values()), rejected_seqs


def find_clusters(tokens_by_id: dict[int, set]) -> dict[int, frozenset[int]]:
    """Map each id to its connected component, using breadth-first search over shared tokens."""
    ids_by_token = defaultdict(set)
    for row_id, tokens in tokens_by_id.items():
        for token in tokens:
            ids_by_token[token].add(row_id)
    clusters = {}
    for start_id in tokens_by_id:
        if start_id not in clusters:
            members, frontier = set(), {start_id}
            while frontier:
                members |= frontier
                frontier_tokens = {
                    token for row_id in frontier for token in tokens_by_id[row_id]
                }
                frontier = {
                    neighbor_id
                    for token in frontier_tokens
                    for neighbor_id in ids_by_token[token]
                } - members
            clusters |= dict.fromkeys(members, frozenset(members))
    return clusters


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance in code points."""
    previous_row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        row = [i]
        for j, b in enumerate(right, 1):
            row.append(
                min(row[-1] + 1, previous_row[j] + 1, previous_row[j - 1] + (a != b))
            )
        previous_row = row
    return previous_row[-1]
