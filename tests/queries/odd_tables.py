"""Small edge-case tables covering ties, boundary values, nulls, duplicates, hot keys and unusual text.

All IDs, comments and malformed payloads are synthetic test data.
"""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq

from reelpulse.schemas import TABLE_SCHEMAS
from tests.helpers import create_arrow_table

# U+FF5A sorts before the emoji by code point, but after it in UTF-16.
USERS = [
    "bot",
    "a",
    "a:b",
    "",
    " ",
    "U1",
    "u1",
    "u1 ",
    "7",
    "true",
    "é",
    "ｚ",
    "😀",
    "u2",
    "u3",
    "u4",
    "u5",
    "u6",
]
REELS = ["viral", "b:c", "c", "", "R1", "r1", "ｚ", "😀", "r2", "r3", "r4", "r5", "r6"]
EVENT_TYPES = [
    "view",
    "view",
    "like",
    "like",
    "comment",
    "comment",
    "comment",
    "LIKE",
    "like ",
    "share",
    "",
]
WATCH_TIMES = [-1, 0, 1000, 1999, 2000, 2001, 5000, 10001, 18_000_000]
SURFACES = ["home", "home", "Home", "", " explore"]
TEXTS = [
    "",
    "  ",
    "awful trash",
    "awful trash!",
    "HATE",
    "skill diet whatever",
    "Stupid, pathetic LOSER!!",
    "İDİOT garbage 😀",
    "ⒶⅣ 𝐀 worst moron",
    'line\nbreak "quoted" back\\slash id*ot',
    "lovely clip",
    "nice one, 100% (really)",
    "so calm " * 3000 + "terrible disgusting idiot",
]
TERMS = [None, "", "  ", "idiot", " IDIOT ", "hat", "hate", "ate", "awful trash", "😀"]
PATTERN_LIKE_TERMS = ["id*ot", "100%", "(really", "k\\s"]

MINUTE = timedelta(minutes=1)
ARCHIVE_START = datetime(2025, 3, 11, tzinfo=UTC)
FEED_START = datetime(2025, 3, 18, tzinfo=UTC)


def write_tables(output_dir, tables):
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )


def generate_edge_case_tables(seed=0):
    generator = _EdgeCaseGenerator(seed)
    return {
        "reel_interactions": generator.spoil(
            [generator.interaction(ARCHIVE_START, 12) for _ in range(700)]
        ),
        "post_comments": generator.spoil(
            [generator.comment(ARCHIVE_START, 6) for _ in range(600)]
        ),
        "interaction_messages": generator.messages(
            [generator.interaction(FEED_START, 5) for _ in range(400)]
        ),
        "comment_messages": generator.messages(
            [generator.comment(FEED_START, 5) for _ in range(400)]
        ),
        "interaction_dumps": generator.dumps(),
        "friend_edges": generator.spoil(generator.edges())
        + [("x", "x"), ("y", "z"), ("z", "w")],
        "friend_graph_lines": generator.graph_lines(),
        "post_catalog": [generator.revision(index) for index in range(30)],
        "comment_reviews": [generator.review(index) for index in range(120)],
        "moderation_terms": [(term, None) for term in TERMS + PATTERN_LIKE_TERMS],
        "friend_graph_exports": generator.graph_exports(),
    }


class _EdgeCaseGenerator(random.Random):
    def skewed(self, values):
        """Return the first value with probability 1/3; otherwise sample uniformly from all values."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def instant(self, start, quarter_days):
        """Return a timestamp on a coarse grid, so gaps often fall exactly on a window, cooldown or timeout boundary."""
        minutes = 360 * self.randrange(quarter_days) + self.choice(
            [0, 0, 0, 2, 2, 5, 10, 35, 40, 60]
        )
        return (
            start
            + minutes * MINUTE
            + timedelta(microseconds=self.choice([0, 0, 0, 0, 1, -1, 1000, -1000]))
        )

    def event(self, start, quarter_days):
        publish_time = self.instant(start, quarter_days)
        publish_time_ms = (
            publish_time - datetime(1970, 1, 1, tzinfo=UTC)
        ) // timedelta(milliseconds=1)
        lag_ms = self.choice(
            [0, 0, 0, 0, 0, 1, 120_000, 300_000, 1_800_000, 86_400_000, -86_400_000]
        )
        event_time_ms = (
            self.choice([0, -1, publish_time_ms // 1000])
            if self.random() < 0.03
            else publish_time_ms - lag_ms
        )
        event_id = "again" if self.random() < 0.1 else f"e{self.randrange(1500)}"
        return {
            "event_id": event_id,
            "event_timestamp": event_time_ms,
            "publish_time": publish_time,
        }

    def interaction(self, start, quarter_days):
        return self.event(start, quarter_days) | {
            "event_type": self.choice(EVENT_TYPES),
            "actor_id": self.skewed(USERS),
            "reel_id": self.skewed(REELS),
            "author_id": self.choice(["maker", "other"]),
            "watch_time_ms": self.choice(WATCH_TIMES),
            "surface": self.choice(SURFACES),
        }

    def comment(self, start, quarter_days):
        fields = {
            "user_id": self.skewed(USERS),
            "post_id": self.skewed(REELS[:6]),
            "comment_text": self.choice(TEXTS),
        }
        return self.event(start, quarter_days) | fields

    def edges(self):
        return [
            {"actor_id": self.skewed(USERS), "friend_id": self.skewed(USERS[::-1])}
            for _ in range(90)
        ]

    def graph_lines(self):
        lines = [f"{edge['actor_id']},{edge['friend_id']}" for edge in self.edges()]
        lines += [
            "actor_id,friend_id",
            "",
            "a",
            "a,",
            "a,,b",
            "a;b",
            "a,u2,extra",
            '"a","u3"',
            "actor_id,friend_id",
        ]
        self.shuffle(lines)
        return [
            (f"part-{index % 2}", index // 2 + 1, line)
            for index, line in enumerate(lines)
        ]

    def graph_exports(self):
        """Generate five friend graph exports. The third contains no edges."""
        exports = [
            self.graph_lines() if index != 2 else [("part-0", 1, "")]
            for index in range(5)
        ]
        return [
            (FEED_START + index * MINUTE, *line)
            for index, lines in enumerate(exports)
            for line in lines
        ]

    def revision(self, revision_id):
        attributes = (
            self.choice(values)
            for values in (
                ["m", "n", "o", None],
                ["art", "unknown", None],
                ["en", None],
            )
        )
        return (
            revision_id,
            self.skewed(REELS[:5]),
            self.instant(ARCHIVE_START, 3),
            *attributes,
        )

    def review(self, review_id):
        text = self.choice([*TEXTS, None])
        is_toxic = self.choice([text in TEXTS[2:9]] * 8 + [True, None])
        event_id = self.choice([None, *(f"e{self.randrange(1500)}" for _ in range(9))])
        return (review_id, self.instant(ARCHIVE_START, 12), event_id, text, is_toxic)

    def spoil(self, rows):
        """Inject nulls in place and return the rows with duplicates appended, including many copies of one row."""
        for row in rows:
            row.update(
                {
                    name: None
                    for name in row
                    if name != "publish_time" and self.random() < 0.015
                }
            )
        return rows + self.sample(rows, len(rows) // 10) + rows[:1] * 12

    def payload(self, event):
        fields = {
            name: value for name, value in event.items() if name != "publish_time"
        }
        json_text = json.dumps(fields, ensure_ascii=self.random() < 0.5)
        field_name = self.choice(list(fields))
        timestamp_fragment = f": {event['event_timestamp']},"
        if self.random() < 0.75:
            return json_text
        return self.choice(
            [
                f" {json_text}\n",
                '{"event_id": 5, "extra": {"event_id": [1, null]}, "flag": true, '
                + json_text[1:],
                json_text.replace(
                    timestamp_fragment, f"{timestamp_fragment[:-1]}.0,", 1
                ),
                json_text.replace(
                    timestamp_fragment, f"{timestamp_fragment[:-1]}e0,", 1
                ),
                json.dumps(fields | {"event_timestamp": str(event["event_timestamp"])}),
                json.dumps(
                    fields | {field_name: self.choice([None, 7.5, True, [], {}])}
                ),
                json_text.replace(
                    f'"{field_name}"', f'"{field_name.title().replace("_", "")}"'
                ),
                f"[{json_text}]",
                f"{json_text} trailing",
                f"{json_text[:-1]},}}",
                json_text[:-9],
                self.choice([None, "", " ", "{}", "null", "17", repr(fields)]),
            ]
        )

    def messages(self, events):
        rows = [
            (index, event["publish_time"], self.payload(event))
            for index, event in enumerate(events)
        ]
        return rows + self.sample(rows, 40) + self.sample(rows, 10) * 5

    def dumps(self):
        def generate_payloads():
            return [
                self.payload(self.interaction(ARCHIVE_START, 4)) or "null"
                for _ in range(4)
            ]

        texts = ["[\n" + ",\n".join(generate_payloads()) + "\n]" for _ in range(20)]
        texts += ["", "[]", " [ ] ", '[1, "a", []]']
        texts += [
            generate_payloads()[0],
            "\n".join(generate_payloads()),
            texts[0][:-1],
            texts[1] + "[]",
        ]
        return [(f"upload-{index}", text) for index, text in enumerate(texts)]
