"""Generate a small asset dataset of edge cases. All data, including the malformed JSON, is synthetic.

The data is skewed: one owner accounts for a third of every table. Timestamps are coarse-grained so that ties and
adjacent intervals are common.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from pastward.functions.time import epoch_millis
from pastward.plans.datasets import SCHEMAS
from tests.support import create_arrow_table

OWNERS = [17, 17, 17, 17, 17, 123, 0, 1, 2, 3, -5, 2**40, 2**63 - 1, -(2**63), 9]
IDS = [5] * 20 + list(range(40)) + [-1, 2**62]
TEXTS = ["a", "a", "A", "a ", "", "null", "é", "é", "검", 'q"\\\t\n\x1f', "😀" * 255]
INVALID_TEXTS = [None, "x" * 255 + " "]
OPS = [*"cccuuuuudd"] * 2 + ["r", "C", "u ", ""]
TIME_STEPS = [timedelta(0)] * 4 + [
    timedelta(minutes=minutes) for minutes in (1, 10, 30, 31, 60, 61)
]
EXTREME_TIMES = [datetime(1970, 1, 1), datetime(9999, 12, 31, 20)]


class _TableGenerator:
    def __init__(self, seed):
        self.rng = random.Random(seed)
        self.pick = self.rng.choice

    def mostly(self, default, *edge_cases):
        return self.pick(edge_cases) if self.rng.random() < 0.08 else default

    def moment(self, start, days, step_days=1):
        return (
            start
            + timedelta(days=self.rng.randrange(0, days, step_days))
            + self.pick(TIME_STEPS)
        )

    def change_time(self):
        return self.moment(datetime(2025, 3, 1), 92, 15) + self.mostly(
            timedelta(0), timedelta(milliseconds=-1)
        )

    def past_time(self):
        start = self.pick(
            [datetime(2024, month, 1) for month in (1, 4, 7, 12)]
            + [datetime(2025, 1, 1)]
        )
        offset_us = self.pick([0, 0, 0, 1, 999, 1500, -1])
        return self.moment(start, 3) + timedelta(microseconds=offset_us)

    def event(self):
        op = self.pick(OPS)
        text = None if op == "d" else self.mostly(self.pick(TEXTS), *INVALID_TEXTS)
        ts_ms = epoch_millis(
            self.mostly(self.change_time(), *EXTREME_TIMES, *[self.change_time()] * 6)
        )
        return op, self.mostly(self.pick(IDS), None), self.pick(OWNERS), text, ts_ms

    def feed(self, make_row, count):
        """Generate rows in random order, with gaps in `seq` and some duplicate deliveries."""
        rows = []
        for _ in range(count):
            rows.append(
                self.pick(rows[-9:])
                if rows and self.rng.random() < 0.15
                else make_row()
            )
        rows = [(3 * i - 20, *row) for i, row in enumerate(rows)]
        return self.rng.sample(rows, len(rows))

    def asset_changes(self):
        def make_change():
            return *self.event(), self.pick(
                [None, self.change_time().replace(microsecond=0)]
            )

        key_changes = [
            (op, 100 + step + (op == "c"), 9, None, 5, None)
            for step in range(12)
            for op in "dc"
        ]
        return self.feed(make_change, 500) + [
            (2**40 + i, *row) for i, row in enumerate(key_changes)
        ]

    def asset_history(self):
        keys = {
            (self.pick(IDS[18:26]), self.pick(OWNERS), self.past_time())
            for _ in range(300)
        }
        keys |= {
            (5, 17, datetime(2025, 3, 1)),
            (5, 1, datetime(1969, 12, 31, 23, 59, 59, 999500)),
        }
        rows = []
        for key in sorted(keys):
            end = self.pick(
                [
                    None,
                    key[2],
                    self.past_time(),
                    *(key[2] + step for step in TIME_STEPS[3:]),
                ]
            )
            rows.append(
                (
                    *key,
                    self.pick(TEXTS[:5]),
                    end,
                    self.mostly(end is None, True, False),
                    self.pick("cu"),
                )
            )
        return rows

    def item_assets(self):
        return [
            (row_id, self.pick(OWNERS + [77]), self.pick(TEXTS))
            for row_id in range(-1, 90, 2)
        ]

    def asset_dumps(self):
        days = [
            date(2025, 3, 1),
            date(2025, 3, 16),
            date(2025, 3, 17),
            date(2025, 4, 15),
        ]
        snapshot_keys = [
            (row_id, day)
            for row_id in range(45)
            for day in days
            if self.rng.random() < 0.8
        ]
        rows = [
            (row_id, self.mostly(OWNERS[row_id % 9], 1), self.pick(TEXTS[:3]), day)
            for row_id, day in snapshot_keys
        ]
        return rows + rows[:20] + rows[:1] * 60

    def corrupted(self, text):
        return self.pick(
            [None, "", text[:-1], text + "x", f"[{text}]", "7", "null", text + text]
        )

    def topic_messages(self):
        def make_message():
            fields = dict(
                zip(("op", "id", "ownerId", "assetInfo", "ts_ms"), self.event())
            )
            return (json.dumps(fields, ensure_ascii=self.pick([True, False])),)

        def corrupt_message(text):
            fields = json.loads(text)
            overrides = self.pick(
                [
                    {"extra": 1},
                    {"id": "7"},
                    {"id": 1.5},
                    {"op": 3},
                    {"ownerId": None},
                    {"ts_ms": 2**63},
                ]
            )
            return self.pick(
                [
                    json.dumps(fields | overrides),
                    '{"op": "d", "ownerId": 17}',
                    self.corrupted(text),
                ]
            )

        rows = []
        for seq, text in self.feed(make_message, 400):
            appended_at = datetime(2025, 6, 1) + timedelta(
                minutes=5 * seq - self.mostly(0, 3, 500)
            )
            rows.append(
                (
                    seq,
                    self.mostly(text, corrupt_message(text)) if seq > 300 else text,
                    appended_at,
                )
            )
        return rows

    def image(self, row_id, owner_id, text):
        image = {
            "id": self.mostly(row_id, "7", "-7", " 7", "x", 1.9, True, 2**63),
            "owner_id": owner_id,
        }
        image["asset_info"] = self.mostly(text, 12, {"a": [1, None]}, False)
        image |= self.pick(
            [
                {},
                {},
                {"grade": self.pick([3, None, "3", 2.5])},
                {"tradable": self.pick([True, 1])},
            ]
        )
        renamed = {"id": row_id, "user_id": owner_id, "account": text}
        return self.mostly(
            image,
            None,
            [],
            {"id": row_id, "owner_id": owner_id},
            renamed,
            renamed | {"owner_id": 4},
        )

    def cdc_envelopes(self):
        def make_envelope():
            op, row_id, owner_id, text, ts_ms = self.event()
            source = {
                "db": self.mostly("testdb", "stagedb", 4),
                "table": self.mostly("asset", "Asset", "a/b", None),
            }
            fields = {
                "before": self.image(
                    row_id,
                    self.pick([owner_id, self.pick(OWNERS)]),
                    self.pick(TEXTS[:3]),
                ),
                "after": self.image(row_id, owner_id, text),
                "source": self.mostly(
                    source
                    | {"ts_ms": self.pick([0, ts_ms - self.rng.randrange(-50, 900)])},
                    None,
                ),
                "op": self.mostly(op, None, 1),
                "ts_ms": self.mostly(ts_ms, None, str(ts_ms), "soon"),
            }
            text = json.dumps(
                self.mostly(fields, {"payload": fields}, {"ts_ms": ts_ms})
            )
            return (self.mostly(text, self.corrupted(text)),)

        return self.feed(make_envelope, 500)

    def wallet_changes(self):
        def make_row_image():
            tags = self.pick([None, [], ["a"], ["a", None], ["b", 'q"']])
            balance = self.pick(
                [
                    None,
                    Decimal("0.00"),
                    Decimal("-0.50"),
                    Decimal("9999999999999999.99"),
                ]
            )
            return self.mostly(
                {
                    "balance": balance,
                    "status": self.pick(["on", "on", "ON", None]),
                    "tags": tags,
                },
                None,
            )

        def make_change():
            key = self.pick(OWNERS), self.pick(["gem", "gem", "gem", "GEM"])
            return (
                self.pick("cuuuudr"),
                *key,
                epoch_millis(self.past_time()),
                make_row_image(),
                make_row_image(),
            )

        return self.feed(make_change, 300)

    def owner_probes(self):
        def make_probe(probe_id):
            timestamp = self.pick(
                [self.past_time(), self.change_time(), self.change_time()]
            )
            amount = self.pick([None, Decimal("1.25"), Decimal("-9999999999.99")])
            owner_id = self.mostly(self.pick(OWNERS), None, 404)
            return (
                probe_id,
                owner_id,
                self.mostly(timestamp, None, *EXTREME_TIMES),
                self.pick(["web", None]),
                amount,
            )

        rows = [make_probe(probe_id) for probe_id in range(-3, 300)]
        return rows + rows[:30] + rows[:1] * 100

    def report_periods(self):
        bounds = [(self.past_time(), self.past_time()) for _ in range(8)]
        bounds += [
            (datetime(2024, 7, 1),) * 2,
            (datetime(2020, 1, 1), datetime(2020, 2, 1)),
        ]
        return [
            (period_id, f"period {period_id}", *interval)
            for period_id, interval in enumerate(bounds)
        ]


def write_edge_case_tables(folder, seed=1):
    generator = _TableGenerator(seed)
    for table, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, getattr(generator, table)()),
            f"{folder}/{table}.parquet",
        )


def write_empty_tables(folder):
    for table, schema in SCHEMAS.items():
        pq.write_table(create_arrow_table(schema, []), f"{folder}/{table}.parquet")
