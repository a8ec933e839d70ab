"""Generator for a small archive of edge cases: ties, adjacent and nested intervals, and missing values.

All names, messages and requests are synthetic test data, including the deliberately malformed ones.
"""

import json
from datetime import timedelta
from itertools import count
from random import Random

from lacuna import schemas
from lacuna.functions.times import OPEN_END
from tests.support import at, make_queue_body, write_table

HOT_COLLECTION = ("SAT_RAIN", "1.0")
REGISTERED_COLLECTIONS = [
    HOT_COLLECTION,
    ("SAT_RAIN", "2"),
    ("SAT_RAIN", "3_rc"),
    ("SAT_WIND", "1"),
    ("SAT_wind", "1"),
    ("SAT_RAIN_1", "0"),
    ("SAT_0.5DEG", "1"),
    ("BUOY_A/B, é", "1"),
    ("BUOY_A B", "1"),
    ("BUOY_A-B", "1"),
    ("BUOY___FAST_", "1.1"),
    ("..", "1"),
]
UNREGISTERED_COLLECTIONS = [
    ("SAT_NEW", "1.0"),
    ("SAT_NEW", "2"),
    ("BUOY_LATE", "1"),
    ("GHOST", "9"),
]
REASON_TEXTS = [
    "Safe mode: reset",
    "safe MODE",
    " Downlink ",
    'said "ok"\nthen left',
    "",
    ": detail only",
    "Éclipse",
]

# Six-hour slots that cross a year boundary and include a local time in the session time zone's DST gap.
FIRST_SLOT = at("2023-12-20 02:30")
SLOT_COUNT = 360


def make_collection_id(name, version):
    return f"{name}___{version.replace('.', '_')}"


class EdgeCaseArchive:
    def __init__(self, seed):
        self.random = Random(seed)
        self.ids = count(-40)

    def write(self, folder):
        tables = {
            schemas.COLLECTIONS: self.collections(),
            schemas.GAPS: self.gaps(),
            schemas.REASONS: self.reasons(),
            schemas.GRANULE_EVENTS: self.with_copies(
                [self.event() for _ in range(700)]
            ),
            schemas.TOPIC_MESSAGES: self.with_copies(
                [self.notification() for _ in range(150)]
            ),
            schemas.QUEUE_MESSAGES: self.with_copies(
                [row for _ in range(200) for row in self.deliveries()]
            ),
            schemas.CATALOG_COLLECTIONS: self.catalog(),
            schemas.GRANULE_PAGES: [self.page() for _ in range(40)],
            schemas.POST_REQUESTS: [self.registration() for _ in range(40)]
            + [self.reason_post() for _ in range(160)],
            schemas.GET_REQUESTS: [self.read_request() for _ in range(220)],
            schemas.COLLECTION_LISTS: [
                (upload, line, self.list_line())
                for upload in range(6)
                for line in range(1, 9)
            ],
        }
        for table, rows in tables.items():
            write_table(folder / f"{table.name}.parquet", table.schema, rows)
        write_table(
            folder / "tolerances.parquet",
            "shortname string, versionid string, granulegap int",
            self.tolerances(),
        )

    def pick(self, default, *edge_cases, chance=0.06):
        return (
            self.random.choice(edge_cases) if self.random.random() < chance else default
        )

    def name(self):
        return (
            HOT_COLLECTION
            if self.random.random() < 0.35
            else self.random.choice(REGISTERED_COLLECTIONS + UNREGISTERED_COLLECTIONS)
        )

    def slot(self, index):
        return FIRST_SLOT + timedelta(hours=6 * index)

    def this_week(self):
        return at("2025-06-24") + timedelta(hours=4 * self.random.randrange(40))

    def with_copies(self, rows):
        return rows + self.random.choices(rows, k=len(rows) // 10) + rows[:1] * 20

    def disjoint(self, boundary_count, fraction, offsets_us):
        slot_indices = self.random.sample(range(-8, SLOT_COUNT + 8), boundary_count)
        boundaries = sorted(
            self.slot(index) + timedelta(microseconds=self.random.choice(offsets_us))
            for index in slot_indices
        )
        boundaries += self.random.choice(
            [[], [OPEN_END], [at("9999-01-01"), at("9999-06-01"), OPEN_END]]
        )
        return [
            interval
            for interval in zip(boundaries, boundaries[1:])
            if self.random.random() < fraction
        ]

    def granule(self):
        start_slot = self.random.randrange(-4, SLOT_COUNT)
        start = self.slot(start_slot) + self.pick(
            timedelta(), timedelta(microseconds=1), timedelta(seconds=0.5)
        )
        end = self.slot(start_slot + self.pick(1, 2, 3, 12, chance=0.3))
        end -= self.pick(
            timedelta(seconds=1), timedelta(), timedelta(seconds=0.25), chance=0.3
        )
        edge_cases = [
            (None, end),
            (start, None),
            (end, start),
            (start, start),
            (start, start - timedelta(seconds=1)),
        ]
        return self.pick(
            self.pick((start, end), *edge_cases),
            (at("1600-02-29"), end),
            (start, OPEN_END),
            chance=0.004,
        )

    def iso(self, timestamp):
        formatted = timestamp and timestamp.isoformat(
            self.pick("T", " ")
        ) + self.random.choice(["Z", "Z", "", "+05:30", "-07:00"])
        return self.pick(
            formatted,
            "",
            "2023-02-30T00:00:00Z",
            "2024-01-05",
            "2024-01-05T10:00",
            " 2024-01-05",
            chance=0.03,
        )

    def json(self, document):
        text = json.dumps(document)
        return self.pick(
            text,
            None,
            "",
            "ping",
            "{}",
            "[]",
            text[:-1],
            text[: len(text) // 2],
            text.replace('"', "'"),
        )

    def sparse(self, fields):
        return {
            name: self.pick(value, None, chance=0.01)
            for name, value in fields.items()
            if self.random.random() > 0.01
        }

    def collections(self):
        end_times = [None, OPEN_END, self.slot(SLOT_COUNT), self.slot(SLOT_COUNT - 60)]
        rows = [
            (
                make_collection_id(*collection),
                self.slot(self.random.randrange(20)),
                self.random.choice(end_times),
            )
            for collection in REGISTERED_COLLECTIONS
        ]
        return [
            *rows,
            ("PLAIN", self.slot(0), None),
            ("SOON___1", at("2026-01-01"), None),
        ]

    def gaps(self):
        collections = REGISTERED_COLLECTIONS[:-2] + REGISTERED_COLLECTIONS[-1:]
        boundary_counts = {
            make_collection_id(*collection): 120 if collection == HOT_COLLECTION else 40
            for collection in collections
        } | {"PLAIN": 9}
        offsets_us = [0, 0, 0, 0, 1, 1_000_000, -9_000_000_000]
        return [
            (next(self.ids), collection_id, *interval)
            for collection_id, boundary_count in boundary_counts.items()
            for interval in self.disjoint(boundary_count, 0.6, offsets_us)
        ]

    def reasons(self):
        return [
            (
                make_collection_id(*collection),
                *interval,
                self.random.choice(REASON_TEXTS),
            )
            for collection in REGISTERED_COLLECTIONS[:8] + UNREGISTERED_COLLECTIONS[-1:]
            for interval in self.disjoint(
                90 if collection == HOT_COLLECTION else 24,
                0.25,
                [0, 0, 1, -9_000_000_000],
            )
        ]

    def tolerances(self):
        values = [None, 0, -5, 1, 21_600, 21_601, 86_400]
        collections = [*REGISTERED_COLLECTIONS[1:9], ("SAT_RAIN", "1_0")]
        return [
            (*collection, self.random.choice(values)) for collection in collections
        ] + [(*HOT_COLLECTION, 43_200)]

    def event(self):
        granule_id = self.pick(f"G{self.random.randrange(150)}", None)
        received_at = at("2025-04-01") + timedelta(
            days=self.random.randrange(80), microseconds=self.pick(0, 1, 2)
        )
        collection_id = make_collection_id(
            *self.pick(self.name(), ("SOON", "1"), chance=0.01)
        ).replace(".", "_")
        return (
            next(self.ids),
            collection_id,
            granule_id,
            self.pick("ingest", "delete", chance=0.25),
            *self.granule(),
            received_at,
        )

    def record(self, **extra_fields):
        start, end = self.granule()
        collection_id = "___".join(self.name())
        return self.sparse(
            {
                "granuleId": "G1",
                "collectionId": collection_id,
                "beginningDateTime": self.iso(start),
                "endingDateTime": self.iso(end),
                **extra_fields,
            }
        )

    def notification(self):
        record = self.record(
            status=self.pick("completed", "Completed", "failed"),
            execution=self.pick(
                "exec/PublishGranule:1", "exec/UpdateMetadata", "exec/Other", chance=0.3
            ),
        )
        payload = self.sparse(
            {
                "event": self.random.choice(["Create", "Update", "Delete", "delete"]),
                "record": record,
            }
        )
        return (f"t{next(self.ids)}", self.this_week(), self.json(payload))

    def deliveries(self):
        message_id = f"q{next(self.ids)}"
        kind = self.pick("ingest", "delete", chance=0.4)
        body = self.pick(
            make_queue_body(self.json({"record": self.record()})),
            None,
            "ping",
            json.dumps({"record": self.record()}),
        )
        batch_ids = self.random.sample(range(40), self.pick(1, 2, 3, 5, chance=0.4))
        sent_at = at("2025-06-24") + timedelta(hours=4 * min(batch_ids))
        return [(message_id, batch_id, kind, sent_at, body) for batch_id in batch_ids]

    def catalog(self):
        def make_catalog_body(**bounds):
            return json.dumps(
                {
                    "items": [
                        {
                            "umm": {
                                "TemporalExtents": [{"RangeDateTimes": [bounds, {}]}]
                            }
                        },
                        {},
                    ]
                }
            )

        start = self.slot(3).isoformat()
        end = (self.slot(200) + timedelta(microseconds=5)).isoformat()
        valid_bodies = [
            make_catalog_body(BeginningDateTime=start + "+02:00"),
            make_catalog_body(BeginningDateTime=start, EndingDateTime=end),
        ]
        bodies = [
            *valid_bodies,
            valid_bodies[0],
            '{"items": []}',
            *valid_bodies,
            '{"items": []}',
            None,
            '{"items": [{"umm": {"TemporalExtents": []}}]}',
            make_catalog_body(BeginningDateTime=start, EndingDateTime=""),
            make_catalog_body(BeginningDateTime=end, EndingDateTime=start),
            '{"items": [',
            *valid_bodies * 2,
        ]
        hit_counts = [None, 0, 3, 30_000, 50_000, 70_000, 10**9]
        return [
            (*collection, self.random.choice(hit_counts), body)
            for collection, body in zip(
                UNREGISTERED_COLLECTIONS + REGISTERED_COLLECTIONS[:-1], bodies
            )
        ]

    def page(self):
        entries = [
            self.sparse(
                {
                    "id": f"G{self.random.randrange(170)}",
                    "time_start": self.iso(start),
                    "time_end": self.iso(end),
                }
            )
            for start, end in (
                self.granule() for _ in range(self.random.choice([0, 1, 8, 20]))
            )
        ]
        return (
            next(self.ids),
            *self.name(),
            self.this_week(),
            self.json({"feed": {"entry": entries}}),
        )

    def registration(self):
        tolerances = [
            None,
            0,
            -7.9,
            90.7,
            1e3,
            2**31,
            "+20",
            " 600 ",
            "1e3",
            "2.5",
            "",
            True,
            43_200,
        ]
        entries = [
            self.sparse(
                {
                    "short_name": name,
                    "version": self.pick(version, "1_0"),
                    "tolerance": self.random.choice(tolerances),
                }
            )
            for name, version in (
                self.name() for _ in range(self.random.choice([0, 1, 2, 5]))
            )
        ]
        body = {
            "collections": entries,
            "backfill": self.random.choice([None, "force", "FORCE", "force ", ""]),
        }
        return (next(self.ids), self.this_week(), "config", self.json(body))

    def reason_post(self):
        def make_entry():
            name, version = self.name()
            start_slot = self.random.randrange(SLOT_COUNT)
            end = self.pick(
                self.slot(start_slot + self.random.randrange(1, 5)),
                self.slot(start_slot) + timedelta(seconds=0.5),
            )
            text = self.pick(self.random.choice(REASON_TEXTS), "é" * 255, "x" * 256)
            return self.sparse(
                {
                    "shortname": name,
                    "version": version,
                    "start_ts": self.iso(self.slot(start_slot)),
                    "end_ts": self.iso(end),
                    "reason": text,
                }
            )

        body = {
            "reasons": [
                make_entry() for _ in range(self.random.choice([0, 1, 1, 1, 1, 2, 3]))
            ]
        }
        return (next(self.ids), self.this_week(), "reasons", self.json(body))

    def read_request(self):
        start_date = self.slot(self.random.randrange(SLOT_COUNT)).date()
        end_date = start_date + timedelta(days=self.random.choice([-1, 0, 0, 1, 2, 30]))
        dates = [
            self.pick(
                self.pick(str(day), None, chance=0.25),
                "2024-1-5",
                "2024-02-30",
                "",
                "9999-03-01",
            )
            for day in (start_date, end_date)
        ]
        flags = [
            self.pick(
                self.random.choice([None, "true", "False", "TRUE"]),
                "",
                "yes",
                chance=0.03,
            )
            for _ in range(2)
        ]
        collection = self.pick(
            self.name(), (None, "1"), ("SAT_RAIN", ""), ("SAT_RAIN", "1_0"), chance=0.1
        )
        endpoint = self.random.choice(["gaps", "gaps", "gaps", "reasons", "report"])
        return (
            next(self.ids),
            self.this_week(),
            endpoint,
            *collection,
            *dates,
            *flags,
            self.random.choice([None, "CSV", "text"]),
        )

    def list_line(self):
        name, version = self.name()
        fields = [
            (
                f'"{name}"'
                if "," in name
                else self.pick(name, f" {name}\t", f'"{name}"', chance=0.3)
            ),
            version,
        ]
        fields += self.random.choice(
            [[], ["15"], [" +20 "], ['"-1"', '"a, b"'], ["ten"], [""], ["2147483648"]]
        )
        return self.pick(
            ",".join(fields),
            "",
            name,
            "Name,version",
            f'"{name},{version}',
            '"a ""b"" c",',
            chance=0.25,
        )
