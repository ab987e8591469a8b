"""Generate small input tables covering edge cases, data skew and malformed records.

All data, including the corrupted text, is synthetic. A third of the rows share one group, member
or venue; timestamps fall on and next to every time boundary used by the jobs; and any leaf field
can be missing, empty or of the wrong type.
"""

from __future__ import annotations

import json
import random
from collections import Counter
from datetime import timedelta

from rollcall.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from rollcall.schema import COUNT_KEY, DETAIL_COLUMNS
from tests.support import (
    MONDAY,
    MONDAY_MS,
    make_topic_records,
    make_batch_log_row,
    nest_leaves,
)

# The last two sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_TEXTS = ["", " ", "a", "A", "é", "é", "x\ny", "it's", "￮", "😀"]
INVALID_NUMBERS = ["", " 1", "1\n", "-1", "+1", "1.0", "١", "many", "1" * 14, "1" * 19]
RESPONSES = ["yes"] * 12 + ["no"] * 6 + ["waitlist", "YES", "yes ", " ", "", "İ"]
INVALID_MESSAGES = [
    "",
    " \t",
    "null",
    "7",
    '"yes"',
    '[{"response":"yes"}]',
    "{}",
    "<html>",
    "{'response':'yes'}",
]

# A town, both sides of the date line, and a pole.
CENTRES = [(48.2, 16.37), (-0.0004, 179.9995), (-0.0004, -179.9995), (89.9995, 10.0)]
INVALID_COORDINATES = [
    ("0", "0.0"),
    ("91", "5"),
    ("5", "-180.5"),
    ("1E999", "5"),
    ("5\n", "5"),
    ("NaN", "5"),
    (".5", "5"),
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.topics = [f"topic-{i}" for i in range(12)] + EDGE_CASE_TEXTS
        self.groups = [
            self._group(group_id)
            for group_id in [*map(str, range(5, 35)), *EDGE_CASE_TEXTS]
        ]
        self.venues = [
            self._venue(venue_id)
            for venue_id in [*map(str, range(70)), *EDGE_CASE_TEXTS]
        ]
        self.members = [*map(str, range(120)), *EDGE_CASE_TEXTS]

    def skewed(self, options: list):
        return (
            options[0] if self.random.random() < 1 / 3 else self.random.choice(options)
        )

    def _place(self) -> tuple[str, str]:
        if self.random.random() < 0.1:
            return self.random.choice(INVALID_COORDINATES)
        lat, lon = self.skewed(CENTRES)
        jitter = self.random.choice([0, 0.0004, 0.002, 0.03])
        return (
            f"{lat + self.random.uniform(-jitter, jitter):.6f}",
            f"{lon + self.random.uniform(-jitter, jitter):.6f}",
        )

    def _description(self) -> dict:
        choice = self.random.choice
        lat, lon = self._place()
        return {
            "group_name": choice(["Chess", "chess", "Choir", None, *EDGE_CASE_TEXTS]),
            "group_country": self.skewed(["xa", "XA", "xb", "", None, "a/b=c"]),
            "group_state": choice([None, None, "", "S"]),
            "group_city": choice(["Alba", "Brig", None]),
            "group_lat": lat,
            "group_lon": lon,
        }

    def _group(self, group_id: str) -> dict:
        start = self.random.choice([0, 1, 7, 14])
        urlkeys = self.topics[start : start + self.random.choice([0, 2, 5, 6, 7, 22])]
        entries = [
            {
                "urlkey": urlkey,
                "topic_name": self.random.choice([None, *EDGE_CASE_TEXTS]),
            }
            for urlkey in urlkeys
        ]
        extras = self.random.choice(
            [[], [], [None], entries[:2], [{"urlkey": None, "topic_name": "Nameless"}]]
        )
        return {
            "group_id": group_id,
            "group_topics": entries + extras,
            **self._description(),
        }

    def _venue(self, venue_id: str) -> dict:
        lat, lon = self._place()
        name = self.skewed(
            ["Town Hall", "town  hall ", "TOWNHALL", "Café", "CAFÉ", " ", "Loft"]
        )
        return {"venue_id": venue_id, "venue_name": name, "lat": lat, "lon": lon}

    def moment_ms(self) -> int:
        """Return a random offset from Monday in milliseconds, within 1 ms of a half-hour boundary."""
        choice = self.random.choice
        half_hours = self.skewed([0, 1, 2, 3, 4, 11, 12, 46, 47])
        return (
            choice([0, 0, 1, 1, 2, 6, 7, 8, 14, 22]) * DAY_MS
            + half_hours * 30 * MINUTE_MS
            + choice([0, 0, 0, -1, 1])
        )

    def leaves(self, after_monday_ms: int) -> dict:
        choice = self.random.choice
        rand = self.random.random
        group = dict(self.skewed(self.groups))
        member_id = self.skewed(self.members)
        if group["group_id"] in EDGE_CASE_TEXTS:
            # Give these groups separate members so the graph has multiple connected components.
            member_id = (
                f"local-{EDGE_CASE_TEXTS.index(group['group_id']) // 3}-{choice('abc')}"
            )
        if rand() < 0.02:
            group |= {
                name: value
                for name, value in choice(self.groups[1:]).items()
                if name in COUNT_KEY
            }
        event_id = f"{group['group_id']}{choice(['', 'e', 'f'])}"
        mtime_ms = MONDAY_MS + after_monday_ms
        fields = {
            **group,
            **(
                self.skewed(self.venues)
                if rand() < 0.95
                else self._venue(choice(self.venues)["venue_id"])
            ),
            "member_id": member_id,
            "member_name": choice(EDGE_CASE_TEXTS),
            "event_id": event_id,
            "event_name": choice(["Chess night", 'Sing "along"', *EDGE_CASE_TEXTS]),
            "event_url": choice([None, "", "https://example.com/e"]),
            "time": str(MONDAY_MS + self.moment_ms() + choice([0, 0, 0, 70 * DAY_MS])),
            "rsvp_id": str(sum(map(ord, f"{member_id}/{event_id}"))),
            "mtime": (
                str(mtime_ms)
                if rand() < 0.97
                else choice([str(mtime_ms // 1000), "007", "0"])
            ),
            "response": choice(RESPONSES),
            "guests": choice(["0", "0", "1", "007", "999", "1000"]),
            "visibility": "public",
        }
        for name in fields:
            if rand() < 0.02:
                fields[name] = None
            elif name in ("mtime", "time", "guests", "rsvp_id") and rand() < 0.05:
                fields[name] = choice(INVALID_NUMBERS)
        return fields

    def text(self, after_monday_ms: int) -> str:
        choice = self.random.choice
        rand = self.random.random
        payload = nest_leaves(**self.leaves(after_monday_ms))
        if rand() < 0.1:
            parent = choice([payload, payload["venue"], payload["group"]])
            parent[choice(["Response", "lat", *EDGE_CASE_TEXTS])] = choice(
                [None, {"a": 1}]
            )
        if rand() < 0.03:
            payload["group"]["group_topics"] = choice(["chess", {"urlkey": "chess"}])
        if rand() < 0.05:
            payload[choice(["venue", "member", "event", "group"])] = choice(
                [None, {}, "", '{"inner": 1}', [{"inner": 1}]]
            )
        if rand() < 0.05:
            payload["guests"] = choice([2, True, 2.50, 0.0001, {"adults": [1, 2]}])
        text = json.dumps(payload, ensure_ascii=rand() < 0.5)
        duplicate_key_text = text[:-1] + ', "response": "no"}'
        return choice(
            [text] * 30
            + [
                duplicate_key_text,
                text[: self.random.randrange(len(text))],
                choice(INVALID_MESSAGES),
            ]
        )

    def records(self, count: int) -> list[dict]:
        choice = self.random.choice
        delays = [
            0,
            0,
            0,
            19_999,
            20_000,
            HOUR_MS,
            HOUR_MS + 1,
            -MINUTE_MS,
            -MINUTE_MS - 1,
        ]
        messages = []
        for _ in range(count):
            after_monday_ms = self.moment_ms()
            value = (
                self.skewed(messages)[1]
                if messages and self.random.random() < 0.1
                else self.text(after_monday_ms)
            )
            timestamp = MONDAY + timedelta(
                milliseconds=after_monday_ms + choice(delays),
                microseconds=choice([0, 0, 999]),
            )
            messages.append((timestamp, choice([value] * 50 + [None])))
        messages.sort(
            key=lambda record: record[0] + timedelta(days=choice([0] * 9 + [9]))
        )
        offsets = Counter({0: 2**16 - 100, 1: 2**33})
        records = []
        for timestamp, value in messages:
            partition = self.skewed([0, 1, 2, 7])
            offsets[partition] += choice([1] * 20 + [2, 2**16])
            records += make_topic_records(
                [value], offsets[partition], partition=partition, timestamp=timestamp
            )
        return records

    def lines(self, count: int, topic_messages: list[str]) -> list[dict]:
        choice = self.random.choice
        texts = [self.text(self.moment_ms()) for _ in range(count // 2)]
        return [
            {
                "line_id": line_id,
                "connection_id": self.skewed([1, 2, 3, 4, 5, 6, line_id]),
                "received_at": MONDAY
                + timedelta(
                    milliseconds=self.moment_ms(), microseconds=choice([0, 1, 999])
                ),
                "line_text": choice(
                    choice([texts, texts, topic_messages, INVALID_MESSAGES])
                )
                + choice([""] * 9 + [" \r", "{}", " x"]),
            }
            for line_id in self.random.sample(range(10 * count), count)
        ]

    def _batch(self) -> dict:
        batch_ids = [3, -2, 0, 1, 4, 9, 2**16 - 1, 2**16, 2**16 + 2, 2**40]
        run_id = self.skewed([1, 2, 3])
        return {
            "run_id": run_id,
            "batch_id": self.skewed(batch_ids[run_id:] if run_id > 1 else [0, 1, 2]),
        }

    def details(self, count: int) -> list[dict]:
        messages = (self.leaves(0) for _ in range(count))
        rows = [
            {name: fields[name] for name in DETAIL_COLUMNS} | self._batch()
            for fields in messages
        ]
        rows += [self._batch() for _ in range(5)]
        return rows + [self.skewed(rows) for _ in range(count // 5)]

    def changelog(self, count: int) -> list[dict]:
        rows = [
            {name: fields[name] for name in COUNT_KEY}
            | self._batch()
            | {"response_count": self.random.randrange(4)}
            for fields in (self.leaves(0) for _ in range(count))
        ]
        return rows + [self.skewed(rows) for _ in range(count // 5)]

    def batch_log(self, archive: list[dict]) -> list[dict]:
        """Generate offset ranges that overlap, leave gaps, are empty, reversed or huge, and end on or next to a record."""
        choice, rows = self.random.choice, {}
        for _ in range(250):
            record = choice(archive)
            batch = self._batch() | choice(
                [{}, {"batch_id": self.random.randrange(40)}]
            )
            start = record["offset"] + choice([0, 0, 1, -1, -40])
            commit_delay = timedelta(
                days=choice([0, 0, 1, 9, 30]), microseconds=choice([0, -1, 1, 1000])
            )
            rows[*batch.values(), record["partition"]] = make_batch_log_row(
                start=start,
                end=start
                + choice([0, -3, 1, 1, 2, 5, 5, 16, 17, 40] * 5 + [300, 2**40]),
                committed_at=choice([record["timestamp"] + commit_delay] * 9 + [None]),
                partition=record["partition"],
                **batch,
            )
        return [*rows.values(), make_batch_log_row(1, 0, 5, partition=99)]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    records = generator.records(1500)
    archive = [record | {"message": record["value"]} for record in records]
    return {
        "topic_records": records,
        "feed_lines": generator.lines(
            400, [record["value"].decode() for record in records if record["value"]]
        ),
        "rsvp_details": generator.details(1000),
        "count_log": generator.changelog(600),
        "raw_archive": archive,
        "detail_batch_log": generator.batch_log(archive),
        "count_batch_log": generator.batch_log(archive),
    }
