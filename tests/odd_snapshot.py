"""Generate a small synthetic snapshot with deliberately malformed rows and one hot key per key type."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from starmere.queries.profiles import OTHER_TABLES
from starmere.schema import FEED_SCHEMA, PROCESSED_SCHEMA, REVIEWS
from starmere.sources.snapshot import SAMPLE_SALT
from tests.rows import (
    HEADER,
    make_arrow_table,
    format_csv_line,
    epoch,
    to_processed_review,
)

_FIRST_ARRIVAL = datetime(2024, 12, 30, 6)
_PRODUCTS = [
    None,
    "",
    " p1",
    "P1",
    "é",
    "\U0001f375",
    "\uff5e",
    *(f"p{number}" for number in range(12)),
]
_ACCOUNTS = [None, "", "user1 ", "USER1", *(f"user{number}" for number in range(60))]
_NAMES = [None, "", "Al", " Zoë Q. ", "a.c*", "x\\E(y", "null"]
_TEXTS = [
    *(
        None,
        "",
        "  ",
        "N/A",
        "#1",
        "stale, mouldy",
        "lovely and fresh",
        "crushed box",
        "茶 \U0001f375",
    ),
    *(
        'say "hi"',
        '"',
        '""',
        '","',
        "one\ntwo",
        "one\r\n\r\ntwo\r",
        "back\\",
        '\\"',
        "\ttab ",
    ),
    *("by ZOË q. herself", "ask user1 or GUEST", "abcc a.c* x\\E(y", "long, " * 400),
]
_TIMES = [
    None,
    0,
    -1,
    2**31 - 1,
    -(2**31),
    epoch(2022),
    epoch(2023, 1, 1) - 1,
    epoch(2023, 1, 1),
    epoch(2023),
]
_BAD_NUMBERS = [
    "4.7",
    "five",
    " 5",
    "+4",
    "05",
    "1e3",
    "-",
    "3000000000",
    "99999999999999999999",
    "٥",
]


def write(output_dir: Path, *, with_rows: bool = True) -> str:
    rng = Random(1)
    stored_reviews = [
        _generate_review(rng) | {"id": review_id, "score": _generate_score(rng)}
        for review_id in range(-5, 700)
    ]
    stored_reviews[::50] = [
        row | {"user_id": "grump", "score": 1} for row in stored_reviews[::50]
    ]
    tables = {
        "reviews_raw": make_arrow_table(
            [_generate_review(rng) for _ in range(400)] * 2 + [{}], REVIEWS.schema
        ),
        "reviews_processed": make_arrow_table(
            [to_processed_review(row, SAMPLE_SALT) for row in stored_reviews],
            PROCESSED_SCHEMA,
        ),
        "review_feed": make_arrow_table(
            _generate_feed(rng, stored_reviews), FEED_SCHEMA
        ),
        "landing_files": pa.Table.from_pylist(_generate_landing_files(rng)),
        "review_json": pa.Table.from_pylist(_generate_json_lines(rng)),
        "erasure_requests": pa.Table.from_pylist(
            [
                {
                    "request_id": request_id,
                    "user_id": account,
                    "requested_at": _FIRST_ARRIVAL,
                }
                for request_id, account in enumerate(
                    ["guest", "guest", None, "", "User2", "user3", "nobody"]
                )
            ]
        ),
        **dict.fromkeys(
            OTHER_TABLES,
            pa.table({"key": [1, 1, None, None], "e.Mail name": ["", None, "x", "x"]}),
        ),
    }
    for name, table in tables.items():
        pq.write_table(
            table if with_rows else table.slice(0, 0), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_score(rng: Random) -> int:
    return rng.choice([-1, 0, 1, 1, 2, 3, 4, 5, 5, 5, 5, 5, 7])


def _generate_review(rng: Random) -> dict:
    def sample_skewed(hot_value: object, other_values: list) -> object:
        return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)

    values = [
        sample_skewed(
            800, [None, 2**62, *(rng.randrange(600, 1100) for _ in range(10))]
        ),
        sample_skewed("bestseller", _PRODUCTS),
        sample_skewed("guest", _ACCOUNTS),
        rng.choice(_NAMES),
        rng.choice([None, -1, 0, 1, 2, 3]),
        rng.choice([None, -2, 0, 2, 3, 8]),
        None if rng.random() < 0.1 else _generate_score(rng),
        sample_skewed(epoch(2024) + rng.choice([0, 0, 1799, 3599, 3600]), _TIMES),
        rng.choice(_TEXTS),
        rng.choice(_TEXTS),
    ]
    return dict(zip(REVIEWS.columns, values, strict=True))


def _generate_feed(rng: Random, stored_reviews: list[dict]) -> list[dict]:
    """Generate five batches of new, redelivered and updated reviews. Most scores in the third batch are null."""
    rows = []
    for index in range(600):
        batch_id = index // 120
        arrived_at = _FIRST_ARRIVAL + timedelta(
            days=batch_id, microseconds=batch_id % 2
        )
        delay_seconds = rng.choice([-60, 0, 1800, 3601, 72 * 3600, 72 * 3600 + 1])
        recent_review = _generate_review(rng) | {
            "review_time": int(arrived_at.replace(tzinfo=UTC).timestamp())
            - delay_seconds
        }
        earlier_review = rng.choice(rows[-3:] + stored_reviews[:2])
        row = rng.choice(
            [
                recent_review,
                recent_review,
                _generate_review(rng),
                earlier_review,
                earlier_review | {"score": _generate_score(rng)},
            ]
        )
        score_override = {"score": None} if batch_id == 2 and index % 3 else {}
        rows.append(
            row
            | score_override
            | {"feed_id": 3 * index - 7, "batch_id": batch_id, "arrived_at": arrived_at}
        )
    return rng.sample(rows, len(rows))


def _generate_landing_files(rng: Random) -> list[dict]:
    def generate_record(quote_all: bool) -> str:
        cells = list(_generate_review(rng).values())
        if rng.random() < 0.2:
            cells[rng.choice([0, 4, 5, 6, 7])] = rng.choice(_BAD_NUMBERS)
        return format_csv_line(
            rng.choice([cells] * 8 + [cells[:7], [*cells, "extra"]]),
            quote_all=quote_all,
        )

    def generate_csv(
        header: str = HEADER,
        count: int = 25,
        line_end: str = "\n",
        quote_all: bool = False,
    ) -> str:
        return line_end.join(
            [header, *(generate_record(quote_all) for _ in range(count))]
        )

    duplicated_csv = generate_csv() + "\n"
    contents_by_path = {
        "bulk.csv": generate_csv(count=150),
        "a b/day=1/first.csv": duplicated_csv,
        "a b/day=2/again+100%.txt": duplicated_csv,
        "windows [12:30].csv": "\ufeff" + generate_csv(line_end="\r\n") + "\r\n",
        "gaps.csv": "\n\n" + generate_csv(line_end="\n\n"),
        "quoted.csv": generate_csv(
            format_csv_line(REVIEWS.header, quote_all=True), quote_all=True
        ),
        "small.csv": generate_csv(count=1),
        "_staff/.draft.csv": generate_csv(count=3),
        "reordered.csv": generate_csv(HEADER.replace("Summary,Text", "Text,Summary")),
        "extra.csv": generate_csv(HEADER + ",Source"),
        "repeated.csv": generate_csv(HEADER + ",Id"),
        "renamed.csv": generate_csv(HEADER.replace("Score", "score")),
        "no_scores.csv": HEADER
        + "\n1,p,u,n,0,0,five,1,s,t" * 3
        + "\n5000,p,u,n,0,0,5,1,s,t",
        "header_only.csv": HEADER,
        "blank.csv": "\ufeff\r\n",
        "empty.csv": "",
        "_src=web/a.csv": duplicated_csv,
        "_in/LARGE.CSV": duplicated_csv,
    }
    return [
        {
            "file_path": path,
            "modified_at": _FIRST_ARRIVAL + timedelta(hours=rng.randrange(4)),
            "file_text": text,
        }
        for path, text in contents_by_path.items()
    ]


def _generate_json_lines(rng: Random) -> list[dict]:
    lines = [
        "",
        "  ",
        "not json",
        "[1]",
        "7",
        "null",
        "{}",
        '{"Id": 1',
        '{"Id": 1} {"Id": 2}',
        "{'Id': 1}",
    ]
    for _ in range(80):
        record = dict(zip(REVIEWS.header, _generate_review(rng).values(), strict=True))
        invalid_fields = rng.choice(
            [
                {},
                {"Score": "5"},
                {"Score": 4.5},
                {"Time": True},
                {"Time": 2**33},
                {"id": 3},
            ]
        )
        extra_fields = rng.choice(
            [{}, {"Meta": {"Id": 9}}, {"Tags": [1]}, {"Price": 2}, {"Price": 2.5}]
        )
        items = list((record | invalid_fields | extra_fields).items())
        lines.append(
            json.dumps(
                dict(rng.sample(items, len(items) - 1)), ensure_ascii=rng.random() < 0.5
            )
        )
    return [
        {"line_id": line_id, "json_line": line} for line_id, line in enumerate(lines)
    ]
