"""Generate small random edge-case tables: nulls, ties, duplicates, malformed text, and hot keys with a third of the rows.

All names, addresses, phone numbers and corrupted bytes here are synthetic test data.
"""

import hashlib
import json
from random import Random

from hearthline.crm.contacts import CONTACT_FIELDS
from hearthline.plans.site import FEATURED_AGENT
from hearthline.schemas import CANONICAL_FIELDS, PROMOTED, SCHEMAS
from tests.support import at, feed_file, request

KEYS = [f"4100000{n}" for n in range(1, 60)] + [
    "",
    " ",
    "41000001 ",
    "TEST1",
    "test1",
    "MA7",
    "é",
    "\U0001f3e0",
    "ｚ",
]
PRICES = [
    "",
    "Call",
    "$450,000",
    " 450000 ",
    "450000.00",
    "0",
    "-5",
    "900",
    "1000",
    "6000",
    "7000.5",
    "1e5",
]
PRICES += [
    "250000\n",
    "\t300000",
    "None",
    "100000",
    "200000",
    "250000",
    "399999.99",
    "400000",
    "400000.01",
    "9" * 13,
]
STREETS = [
    "Quillon Street",
    "QUILLON  street ",
    "Quilon Stret",
    "Tarnwood Way",
    "Tarnwöod Way",
    "A",
    "Bc",
    "",
]
ROOMS = ["", "0", "1", "2", "2.5", "3", "3", "3.0", " 3", "3+"]
STATUSES = [
    "ACT",
    "ACT",
    "ACT",
    "NEW",
    "RAC",
    "SOLD",
    "SLD",
    "act",
    "ACT ",
    "",
    "Unsold",
    "Active",
]
AGENTS = [
    FEATURED_AGENT.id,
    FEATURED_AGENT.id,
    FEATURED_AGENT.id.lower(),
    "AG2",
    "AG20",
    "",
    " ",
    "AGENT-000000123",
    "A.*",
    "Zoë",
]
FEED_VALUES = {
    "PROPERTY_TYPE": ["SF", "SF", "MF", "CC", "RN", ""],
    "STATUS": STATUSES,
    "LIST_PRICE": PRICES,
    "STREET_NUMBER": ["27", "27", "27 ", "5", "8", "13", ""],
    "STREET_NAME": STREETS,
    "UNIT_NO": ["", " ", "2B", "2b", *map(str, range(20))],
    "TOWN_NUM": ["101", "101", "102", "210", "1_1", ""],
    "CITY": ["Velmouth", "VELMOUTH ", "Velmuth", "Ålby", "", " "],
    "STATE": ["MA", ""],
    "ZIP_CODE": ["01002", "", "01002\t"],
    "NO_BEDROOMS": ROOMS,
    "NO_FULL_BATHS": ROOMS,
    "SQUARE_FEET": ["", "0", "850", "1200", "2400.5", "n/a"],
    "LIST_AGENT": AGENTS,
    "LIST_AGENT_NAME": ["Pat Example", ""],
    "LATITUDE": ["", "0", "0.5", "1.5", "2.5", "5.5", "1e0", "NaN"],
    "LONGITUDE": ["", "-0.5", "0.5", "1.5", "2.5", "5.5"],
    "MLS_NUMBER": ["", "N1", *(f"N{n}" for n in range(40))],
    "LISTING_STATUS": ["Open", ""],
    "REMARKS": [
        "",
        "a | b",
        'a 6" step',
        '"Big" house',
        "two\n\nlines",
        "back\\slash",
        f"ask {FEATURED_AGENT.id}",
        "�\x1br",
    ],
}
FILES = [(feed_type, board) for feed_type in ("sf", "cc", "rn", "bu") for board in "ab"]
NAMES = [None, "", "Mara", "OMAR", " Zoë\t", " Lee", "Ann Marie"]
PHONES = [
    None,
    "",
    "( ) -",
    "000-000-0000",
    "555-0142",
    "+1 978 555 0142",
    "19785550142.0",
    "9785550142\n",
]
PHONES += [
    "٩٧٨٥٥٥٠١٤٢",
    *(
        f"{prefix}978.555.01{n:02d}"
        for prefix in ("", "1-", "00 ")
        for n in range(38, 46)
    ),
]
BROKEN_FILES = [
    None,
    b"",
    b"LIST_NO|STATUS\n",
    b"<html>Session expired</html>\nsign in",
    b"\nLIST_NO\n7",
]
EMAILS = [
    None,
    "",
    " ",
    *(f"{name}{n}@example.com " for name in ("a", "A") for n in range(15)),
]
TEXTS = [None, "", " ", "call back", "línea\nnueva", '{"json": "inside"}']
BAD_BODIES = [
    None,
    "",
    "{",
    '{"content": "cut',
    "[]",
    '[{"title": "x"}]',
    "null",
    "{'title': 'x'}",
    '{"title": "x"} x',
]


def _square_ring(low: float, high: float) -> list[list[float]]:
    return [[low, low], [high, low], [high, high], [low, high], [low, low]]


BOUNDARIES = [
    json.dumps(
        {"type": "Polygon", "coordinates": [_square_ring(-1, 3), _square_ring(1, 2)]}
    ),
    json.dumps({"type": "Polygon", "coordinates": [_square_ring(-170, 170)]}),
    json.dumps(
        {
            "type": "Polygon",
            "coordinates": [[[0.1, 0.1], [6, 0.2], [0.2, 6], [0.1, 0.1]]],
        }
    ),
    json.dumps(
        {
            "type": "MultiPolygon",
            "coordinates": [
                [_square_ring(0.25, 2)],
                [_square_ring(1, 3)],
                [_square_ring(5, 6)],
            ],
        }
    ),
    json.dumps({"type": "Polygon", "coordinates": [_square_ring(1.4999, 1.5001)]}),
    json.dumps({"type": "Polygon", "coordinates": [_square_ring(-1, 3)]})[:-1],
    json.dumps({"type": "Polygon", "coordinates": []}),
    json.dumps({"type": "MultiLineString", "coordinates": [_square_ring(-1, 3)]}),
    "",
    None,
]


class _RowGenerator(Random):
    def hot(self, choices: list) -> object:
        """Simulate a hot key: return the first choice a third of the time, otherwise sample uniformly."""
        return choices[0] if self.random() < 1 / 3 else self.choice(choices)

    def some(self, field_choices: dict[str, list], fraction: float) -> dict:
        """Sample about `fraction` of the fields and give each a random value, occasionally null."""
        sampled_fields = [name for name in field_choices if self.random() < fraction]
        return {
            name: None if self.random() < 0.08 else self.choice(field_choices[name])
            for name in sampled_fields
        }

    def feed_content(self, keys: list[str]) -> bytes | None:
        if self.random() < 0.2:
            return self.choice(BROKEN_FILES)
        header = ["LIST_NO", *self.sample(list(FEED_VALUES), len(FEED_VALUES) - 2)]
        self.shuffle(header)
        lines = ["|".join(header)]
        for _ in range(self.randrange(1, 14)):
            key = self.hot(KEYS) if self.random() < 0.4 else self.choice(keys)
            cells = [
                key if name == "LIST_NO" else self.choice(FEED_VALUES[name])
                for name in header
            ]
            cells = self.choice([cells] * 8 + [cells[:6], [*cells, "surplus"], []])
            quote_flags = [
                cell.startswith('"')
                or "|" in cell
                or "\n" in cell
                or self.random() < 0.1
                for cell in cells
            ]
            lines.append(
                "|".join(
                    '"' + c.replace('"', '""') + '"' if quote else c
                    for c, quote in zip(cells, quote_flags)
                )
            )
        text = ("\n".join(lines) + self.choice(["", "\n"])).replace(
            "\n", self.choice(["\n", "\r\n"])
        )
        return text.encode().replace(
            b"Street", self.choice([b"Street", b"Str\xffeet\xe2\x82"])
        )

    def feed_tables(self) -> tuple[list[dict], list[dict]]:
        files = []
        ledger = []
        file_ids = iter(self.sample(range(1000), 200))
        for feed_type, board in FILES:
            keys = self.sample(KEYS, 8)
            versions = [self.feed_content(keys) for _ in range(3)]
            for hour in (1, 2, 3, 4):
                downloads = range(self.choice([0, 1, 1, 1, 2]))
                files += [
                    feed_file(
                        next(file_ids), hour, feed_type, self.choice(versions), board
                    )
                    for _ in downloads
                ]
            name = (
                f"idx_{feed_type}_{self.choice([board, board, board, board * 2])}.txt"
            )
            digest = hashlib.md5(versions[0] or b"").hexdigest()
            ledger.append(
                {
                    "file_name": name,
                    "hash": digest,
                    "processed_at": at(-1),
                    "file_path": f"/feeds/{name}",
                }
            )
        return files, ledger

    def feed_rows(self) -> list[dict]:
        rows = []
        for row_id in self.sample(range(-100, 2000), 400):
            hours = -168 * self.randrange(1, 6)
            delay = self.choice(
                [-0.0001, 0, 0.5, 1, 1.000001, 2, 200 * self.random() ** 9]
            )
            fields = self.some(FEED_VALUES, 1) | {
                "LIST_NO": "" if hours == -504 else self.hot([*KEYS, None])
            }
            lineage = {
                "file_name": "idx_{}_{}.txt".format(*self.hot(FILES)),
                "row_id": row_id,
            }
            timestamps = {"snapshot_at": at(hours), "received_at": at(hours + delay)}
            rows.append(
                {name.lower(): value for name, value in fields.items()}
                | lineage
                | timestamps
            )
        return rows + self.choices(rows, k=40)

    def listing(self, row_id: int) -> dict:
        key = self.hot([*KEYS[:-12], *KEYS[-9:], None, None])
        fields = self.some(FEED_VALUES, 0.9) | {"LIST_NO": key}
        document = {
            name: fields.get(field)
            for name, field in CANONICAL_FIELDS.items()
            if self.random() < 0.9
        }
        document |= self.some(
            {"StateOrProvince": ["MA", "MA", "ma"], "Latitude": ["1.5"]}, 0.9
        )
        nested = {
            "_raw_data": fields,
            "_file_source": "idx_{}_{}.txt".format(*self.hot(FILES)),
        }
        manual_fields = self.some(
            {"City": FEED_VALUES["CITY"], "LIST_AGENT": AGENTS, "PublicRemarks": TEXTS},
            0.7,
        )
        document |= self.choice(
            [nested] * 5 + [fields] * 3 + [manual_fields, nested | {"_raw_data": {}}]
        )
        if self.random() < 0.2:
            document |= {
                "auto_marked_sold": True,
                "marked_sold_at": "2025-04-01T00:00:00",
            }
        columns = {column: document.get(name) for column, name in PROMOTED.items()}
        columns |= self.some(
            {"listingstatus": STATUSES, "listprice": PRICES, "city": ["101"]}, 0.2
        )
        data = json.dumps(document, ensure_ascii=False)
        return {
            "id": row_id,
            "listing_key": key,
            "data": data,
            "updated_at": at(-self.randrange(6) ** 4),
            **columns,
        }

    def contact_fields(self, fraction: float) -> dict:
        overrides = {
            "first_name": NAMES,
            "last_name": NAMES,
            "primary_personal_email": EMAILS,
        }
        return self.some(
            dict.fromkeys(CONTACT_FIELDS, TEXTS)
            | overrides
            | {"primary_personal_phone": PHONES},
            fraction,
        )

    def contact(self, row_id: int) -> dict:
        time_choices = dict.fromkeys(
            ("created_at", "updated_at", "last_contacted_at"),
            [at(-2000), at(-30), at(-1), at(5)],
        )
        other_choices = {
            "full_name": NAMES,
            "health_score": [0, 40, 100],
            "custom_tags": TEXTS,
            "stage": ["Lead", "Active"],
        }
        return (
            {"id": row_id}
            | self.contact_fields(1)
            | self.some(time_choices | other_choices, 0.9)
        )

    def request(self, seq: int) -> dict:
        due_dates = [
            "2025-04-20",
            "2025-04-20T02:30:00",
            "2025-03-09T02:30:00",
            "2025-02-30",
            "2025-4-2",
            "soon",
            "",
        ]
        task = {
            "title": TEXTS,
            "description": TEXTS,
            "status": TEXTS,
            "priority": TEXTS,
        }
        task = self.some(task, 0.7) | self.some({"due_date": due_dates}, 0.5)
        neighborhood = self.some(
            {"name": NAMES, "geojson": BOUNDARIES, "share_link": TEXTS}, 0.6
        )
        event_choices = dict.fromkeys(
            ("occurred_at", "type", "title", "body"), TEXTS[1:]
        )
        metadata_choices = {
            "metadata": [
                {},
                {"listing_key": "7", "more": {"a": None}},
                [1],
                '{"listing_key": "text"}',
            ]
        }
        search_choices = {
            "city": [
                "",
                "10",
                "1_1",
                "VELM",
                "%",
                "v%th",
                "___",
                "ål",
                "velmouth ",
                "\\",
            ],
            "state": ["", "MA"],
            "status": ["", "ACT", "SOLD"],
            "min_price": [0, 1, 7000, 7001, 250000, 400000],
            "max_price": [0, 6999, 400000, 10**15],
            "bedrooms": [0, 3],
            "bathrooms": [1, 3],
            "exclude_sold": [True, False],
        }
        bodies = {
            "contact_create": self.contact_fields(0.5),
            "contact_update": self.contact_fields(0.15)
            | self.some({"stage": TEXTS, "notes": TEXTS}, 0.2),
            "note_add": self.some({"content": TEXTS, "first_name": NAMES}, 0.85),
            "note_update": self.some({"content": TEXTS}, 0.9),
            "task_create": task,
            "task_update": dict(self.sample(list(task.items()), len(task) // 2)),
            "neighborhood_create": neighborhood,
            "neighborhood_update": neighborhood,
            "event_create": self.some(event_choices, 0.95)
            | self.some(metadata_choices, 0.8),
            "link_add": self.some({"is_primary": [True, False]}, 0.8),
            "listing_get": self.some({"ListingKey": [self.hot(KEYS)]}, 0.9),
            "listing_put": self.some(
                {
                    "ListingKey": [self.hot(KEYS), "own-1"],
                    "ListPrice": PRICES,
                    "City": NAMES,
                },
                0.8,
            ),
            "listing_search": self.some(search_choices, 0.35),
        }
        bodyless_actions = [
            "contact_get",
            "contact_delete",
            "note_delete",
            "task_delete",
            "neighborhood_delete",
        ]
        frequent_actions = ["link_add", "link_remove", "contact_update", "note_add"]
        action = self.choice([*bodies] * 3 + frequent_actions * 4 + bodyless_actions)
        sample_id = self.choice if action.endswith("delete") else self.hot
        id_limits = {
            "contact_id": 90,
            "neighborhood_id": 20,
            "task_id": 70,
            "note_id": 25,
        }
        target_ids = {
            name: sample_id([*range(1, limit), 0, None])
            for name, limit in id_limits.items()
        }
        return request(
            seq,
            action,
            self.choice(BAD_BODIES) if self.random() < 0.1 else bodies.get(action),
            **target_ids,
        )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table. Required columns and unique ids are the only constraints they satisfy."""
    generator = _RowGenerator(seed)
    contact_ids = list(range(1, 90))
    timestamps = [at(-48), at(-1), at(0), at(3)]
    files, ledger = generator.feed_tables()
    listings = [
        generator.listing(row_id) for row_id in generator.sample(range(1000), 200)
    ]
    metadata = [None, "{}", '{"listing_key": "7", "seconds": 3}', "[1]", "{", ""]
    task_choices = {
        "title": TEXTS,
        "due_at": timestamps,
        "status": ["pending", "pending", "Pending", "completed"],
    }
    link_keys = sorted(
        {
            (generator.hot(contact_ids), generator.hot(list(range(1, 20))))
            for _ in range(150)
        }
    )

    def make_child_row(row_id: int, field_choices: dict[str, list]) -> dict:
        required = {
            "id": row_id,
            "contact_id": generator.hot(contact_ids),
            "created_at": generator.choice(timestamps),
        }
        return required | generator.some(field_choices, 0.9)

    tables = {
        "feed_files": files,
        "file_ledger": ledger,
        "feed_rows": generator.feed_rows(),
        "listings": listings
        + [
            row | {"id": 1000 + i}
            for i, row in enumerate(generator.choices(listings, k=20))
        ],
        "sync_runs": [
            {
                "run_id": run_id,
                "job": generator.hot(
                    [
                        "manual_run",
                        "sync_a",
                        "sync_b",
                        "",
                        *(f"once_{n}" for n in range(4)),
                    ]
                ),
                "started_at": at(generator.randrange(-60, 4)),
                "duration": generator.random() * 100,
                "status": generator.choice(["success", "success", "failed", "running"]),
                "error": generator.choice(TEXTS),
            }
            for run_id in generator.sample(range(1000), 250)
        ],
        "crm_contacts": [generator.contact(row_id) for row_id in contact_ids[:80]],
        "crm_neighborhoods": [
            {
                "id": row_id,
                "name": generator.choice(NAMES),
                "geojson": BOUNDARIES[(row_id - 1) % 10],
                "created_at": at(-9),
            }
            for row_id in range(1, 17)
        ],
        "crm_contact_neighborhoods": [
            {
                "contact_id": contact_id,
                "neighborhood_id": neighborhood_id,
                "created_at": generator.choice(timestamps),
            }
            | generator.some({"is_primary": [True, False]}, 0.85)
            for contact_id, neighborhood_id in link_keys
        ],
        "crm_timeline_events": [
            make_child_row(row_id, {"event_type": TEXTS, "metadata": metadata})
            for row_id in range(200)
        ],
        "crm_tasks": [
            make_child_row(row_id, task_choices) for row_id in range(1, 120, 2)
        ],
        "crm_notes": [
            {"id": row_id, "content": generator.choice(TEXTS)}
            for row_id in range(1, 20)
        ],
        "api_requests": [
            generator.request(seq) for seq in generator.sample(range(5000), 900)
        ],
    }
    assert tables.keys() == SCHEMAS.keys()
    return tables
