"""Generate a small forum dataset with realistic data quality issues. All texts and accounts are synthetic.

The data is skewed: one thread, one account and one fetched ID each make up a third of their table. Nullable
columns contain nulls, fetches include duplicates and out-of-range values, replies form cycles, and dump lines
are deliberately malformed.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import create_arrow_table
from threadloom.sources.folder import DECLARED_SCHEMAS
from threadloom.sources.records import COMMENTS, SUBMISSIONS

SCHEMAS = {
    **DECLARED_SCHEMAS,
    "raw_submissions": SUBMISSIONS.schema,
    "raw_comments": COMMENTS.schema,
    "documents": "doc_id bigint, text string",
    "pages": "page_id bigint, html string",
}

WORDS = [
    "the",
    "of",
    "spark",
    "lake",
    *(a + b for a in ("ka", "lo", "mi", "nu", "pe") for b in "bcdfghjkmnpqrstv"),
]
EDGE_CASE_FRAGMENTS = [
    *(
        "SPARK",
        "a",
        "x9y",
        "café",
        "İstanbul",
        "Kelvin",
        "straße",
        "数据",
        "🚀",
        "\n",
        "\r\n",
        "  ",
    ),
    *(
        "ab<br>cd",
        "<a\nhref>",
        "<>",
        "<",
        ">",
        "[deleted",
        "i am a bot",
        "https://site.example/the",
    ),
]
MARKERS = ["[deleted]", "[Removed]", "[View Poll]", "*I am a bot"]
COMMUNITIES = ["main", "main", "Main", "side"]
YEAR_START = int(datetime(2023, 1, 1, tzinfo=UTC).timestamp())
FETCH_START = datetime(2024, 1, 5, tzinfo=UTC)
NON_NULLABLE_COLUMNS = {"id", "name", "link_id", "parent_id", "community"}

EDGE_CASE_JSON_VALUES = [
    *(
        "null",
        "[]",
        "{}",
        "[ ]",
        "[null]",
        '""',
        '"7"',
        '"true"',
        "true",
        "12.0",
        "1.2e1",
        "1.5",
        "-0",
        "40000",
    ),
    *(
        "-32768",
        "3000000000",
        "1e30",
        "0.995",
        "9.996",
        '{"name": "ann"}',
        '{"name": 5}',
        '{"karma": 1}',
        '"\\u00e9"',
    ),
]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    "[]",
    '"text"',
    "{}",
    '{"id": "q"',
    '{"id": "q", "name": "t3_q"} x',
]


class EdgeCaseForumGenerator:
    def __init__(self, seed: int = 0):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, pa.Table]:
        choice = self.random.choice
        post_ids = ["0012", "1e5", "null", *(f"p{n}" for n in range(97))]
        posts = [self.post(bare_id) for bare_id in post_ids]
        posts[0].update(
            is_self=True,
            title="the pinned thread",
            selftext="spark",
            created_utc=YEAR_START,
        )
        comments = self.comments(posts, 900)
        stored_posts = posts[:80]
        stored_names = {row["name"] for row in stored_posts}
        rows_by_table = {
            "raw_submissions": stored_posts,
            "raw_comments": [
                row for row in comments[:750] if row["link_id"] in stored_names
            ],
            "submission_fetches": self.fetches([posts[0], *posts[60:95]], 150),
            "comment_fetches": self.fetches(comments[650:], 600),
            "archive_lines": self.dump_lines(posts[70:], comments[730:780]),
            "post_ids": [
                (post_id,)
                for post_id in [
                    "0012",
                    "0012",
                    None,
                    "",
                    " p70",
                    'a"b,c',
                    "x\ny",
                    *post_ids[66:],
                ]
            ],
            "stop_words": [
                (word,) for word in ["the", "the", "of", "LAKE", "a", "&", ""]
            ],
            "topic_filters": [
                (n // 2, choice([*WORDS[:8], "Spark", " lake", "", None, "unknown"]))
                for n in range(41)
            ],
            "ingest_requests": self.requests(),
            "documents": [(n, self.or_null(self.text(70))) for n in range(60)],
            "pages": [
                (n, self.or_null(f"<p class='x'>{self.text(70)}</p>"))
                for n in range(30)
            ],
        }
        return {
            name: create_arrow_table(SCHEMAS[name], rows)
            for name, rows in rows_by_table.items()
        }

    def or_null(self, value):
        return None if self.random.random() < 0.06 else value

    def text(self, max_words: int) -> str:
        weights = [1 / rank for rank in range(1, len(WORDS) + 1)]
        tokens = self.random.choices(WORDS, weights, k=self.random.randrange(max_words))
        tokens += self.random.choices(EDGE_CASE_FRAGMENTS, k=self.random.randrange(3))
        if self.random.random() < 0.05:
            tokens.append(self.random.choice(MARKERS))
        return " ".join(self.random.sample(tokens, len(tokens)))

    def record(self, **extra_fields) -> dict:
        choice = self.random.choice
        account = choice(
            ["bot", f"u{self.random.randrange(8)}", f"u{self.random.randrange(60)}"]
        )
        fields = {
            "archived": choice([True, False]),
            "author": choice([account, account.upper(), ""]),
            "author_fullname": f"t2_{account}",
            "author_flair_text": choice(["", "mentor"]),
            "created": 0,
            "created_utc": YEAR_START + 3_600 * self.random.randrange(5_000, 8_000),
            "permalink": f"/c/{extra_fields['id']}",
            "score": self.random.randrange(-3, 50),
            "ups": choice(
                [
                    0,
                    1,
                    1,
                    1,
                    2,
                    self.random.randrange(-5, 200),
                    self.random.randrange(9),
                    32_767,
                    -32_768,
                ]
            ),
            "community": choice(COMMUNITIES),
            **extra_fields,
        }
        return {
            name: value if name in NON_NULLABLE_COLUMNS else self.or_null(value)
            for name, value in fields.items()
        }

    def post(self, bare_id: str) -> dict:
        choice = self.random.choice
        return self.record(
            id=bare_id,
            name=f"t3_{bare_id}",
            domain=choice(["site.example", "Site.Example", "other.example", ""]),
            is_self=self.random.random() < 0.8,
            link_flair_text=choice(["Help", "help", "Career", ""]),
            link_flair_type="text",
            num_comments=choice([0, 3, 5, 5, self.random.randrange(40), 32_767]),
            num_crossposts=0,
            upvote_ratio=Decimal(self.random.randrange(101)) / 100,
            selftext=self.text(30),
            subreddit_subscribers=self.random.randrange(10**6),
            title=self.text(6),
            url="https://site.example",
        )

    def comments(self, posts: list[dict], num_comments: int) -> list[dict]:
        threads: dict[str, list[str]] = {}
        rows = []
        for index in range(num_comments):
            name, is_pinned = f"t1_c{index}", index % 3 == 0
            link_id = (posts[0] if is_pinned else self.random.choice(posts[5:]))["name"]
            parent_candidates = threads.setdefault(link_id, [link_id])
            parent_id = self.random.choice(
                [
                    link_id,
                    parent_candidates[-1],
                    parent_candidates[-1],
                    self.random.choice(parent_candidates),
                ]
            )
            if self.random.random() < 0.04:
                parent_id = self.random.choice(
                    [name, f"t1_c{index + 3}", "t1_gone", "t1_c0", "t3_p9"]
                )
            body = (
                self.text(20).replace("[View Poll]", "") if is_pinned else self.text(20)
            )
            extra_fields = {
                "link_id": link_id,
                "parent_id": parent_id,
                "is_submitter": index % 7 == 0,
                "distinguished": "admin",
            }
            rows.append(
                self.record(id=f"c{index}", name=name, body=body, **extra_fields)
            )
            parent_candidates.append(name)
        return rows

    def fetches(self, records: list[dict], num_fetches: int) -> list[dict]:
        choice, rows = self.random.choice, []
        for fetch_id in range(num_fetches):
            row = dict(records[0] if fetch_id % 3 == 0 else choice(records))
            fetched_at = FETCH_START + timedelta(days=12) * fetch_id / num_fetches
            row.update(
                fetch_id=fetch_id,
                fetched_at=fetched_at,
                author=self.or_null({"name": row["author"]}),
            )
            if "body" in row:
                created_utc = int(fetched_at.timestamp()) // 7_200 * 7_200 - choice(
                    [0, 1, 3_600, 3_601, 7 * 86_400]
                )
                row["created_utc"] = choice(
                    [created_utc, created_utc, row["created_utc"]]
                )
                row["body"] = choice(
                    [
                        row["body"],
                        row["body"],
                        self.text(20),
                        "[deleted]",
                        "so [REMOVED]",
                    ]
                )
                invalid_values = {
                    "id": None,
                    "name": None,
                    "link_id": None,
                    "parent_id": None,
                    "score": -32_769,
                }
            else:
                row["upvote_ratio"] = choice([0.5, 0.5, 0.97, 0.125, 9.994, None])
                row["selftext"] = choice([row["selftext"]] * 5 + [self.text(30)])
                invalid_values = {
                    "id": None,
                    "name": None,
                    "subreddit_subscribers": 2**31,
                    "num_comments": 32_768,
                }
                invalid_values["upvote_ratio"] = choice(
                    [float("nan"), float("inf"), 9.996, -10.0]
                )
            row["ups"] = choice([row["ups"]] * 9 + [fetch_id, 40_000])
            row.update(
                {
                    name: value
                    for name, value in invalid_values.items()
                    if self.random.random() < 0.03
                }
            )
            rows += [row] * choice([1, 1, 1, 2])
        return self.random.sample(rows, len(rows))

    def dump_lines(self, posts: list[dict], comments: list[dict]) -> list[tuple]:
        choice, lines = self.random.choice, []
        for _ in range(400):
            kind, record = choice(
                [("submission", choice(posts)), ("comment", choice(comments))]
            )
            json_fields = {
                name: json.dumps(value, default=float) for name, value in record.items()
            }
            json_fields[choice([*json_fields, "ID", "media.type", "author", "ups"])] = (
                choice(EDGE_CASE_JSON_VALUES)
            )
            json_fields.pop(choice(list(json_fields)))
            if json_fields.get("id", "").startswith('"') and json_fields.get(
                "name", ""
            ).startswith('"'):
                json_fields.update(
                    id=json.dumps(record["id"]), name=json.dumps(record["name"])
                )
            entries = self.random.sample(
                [
                    f'"{name}" : {json_value}'
                    for name, json_value in json_fields.items()
                ],
                len(json_fields),
            )
            lines.append((kind, " {" + ", ".join(entries) + "}\n"))
        complete_payload = lines[0][1]
        lines += [
            (kind, payload)
            for kind in ("submission", "comment")
            for payload in MALFORMED_PAYLOADS
        ]
        lines += [
            ("message", complete_payload),
            (lines[0][0], complete_payload + complete_payload),
            (lines[0][0], f"{complete_payload},{complete_payload}"),
        ]
        return [
            (line_id, kind, choice(COMMUNITIES), payload)
            for line_id, (kind, payload) in enumerate(lines)
        ]

    def requests(self) -> list[tuple]:
        date_ranges = [
            (None, None),
            ("", ""),
            ("2023-08-01", "2023-10-01"),
            ("2023-09-15", None),
            (None, "2023-09-01"),
        ]
        date_ranges += [
            ("2023-10-01", "2023-08-01"),
            ("2023-09-01", "2023-09-01"),
            ("1970-01-01", "9999-12-31"),
        ]
        date_ranges += [
            (invalid_date, None)
            for invalid_date in (
                "2023-02-30",
                "2023-9-1",
                " 2023-09-01",
                "2023-09-01\n",
                "20230901",
                "x",
            )
        ]
        requests = [
            (community, *bounds)
            for community in ("main", "Main", "other", None)
            for bounds in date_ranges
        ]
        return [
            (request_id, date(2024, 1, 20), *request)
            for request_id, request in enumerate(requests)
        ]


def write_tables(tables: dict[str, pa.Table], data_dir: Path) -> str:
    """Write each table to `data_dir` as Parquet and return the directory path."""
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
