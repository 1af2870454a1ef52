"""Small synthetic test tables with hot keys, ties, nulls, extreme timestamps and deliberately malformed text."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

MONDAY = 1_740_960_000
DAY = 86_400

TEXT, NUMBER = pa.string(), pa.int64()
_EVENT_FIELDS = {
    "user_id": TEXT,
    "item_id": TEXT,
    "action": TEXT,
    "timestamp": NUMBER,
    "category": TEXT,
}
_LINE_FIELDS = {"line_id": NUMBER, "file_name": TEXT, "line_no": NUMBER, "line": TEXT}
SCHEMAS = {
    "user_behavior": _EVENT_FIELDS,
    "behavior_feed": {"message_id": NUMBER, "received_at": NUMBER, **_EVENT_FIELDS},
    "behavior_lines": _LINE_FIELDS,
    "access_lines": _LINE_FIELDS,
    "events": {
        "event_id": NUMBER,
        "ts": pa.timestamp("us"),
        "user_id": NUMBER,
        "event_type": TEXT,
        "props": TEXT,
    },
}

# The last two values sort differently by code point than by UTF-16 code unit.
EDGE_CASE_TEXT = [
    None,
    "",
    " padded ",
    "a,b",
    'say "hi"',
    "back\\slash",
    "two\nlines",
    "café",
    "café",
    "～",
    "\U0001f600",
]
EDGE_CASE_ACTIONS = [None, "", "BUY", "share", "refund"]
EDGE_CASE_TIMESTAMPS = [
    None,
    -1,
    0,
    1,
    253_402_300_799,
    253_402_300_800,
    MONDAY * 1000,
    -(2**63),
    2**63 - 1,
]

EDGE_CASE_CSV_LINES = [
    "",
    " \t ",
    "# a remark",
    "user_id,item_id,action,timestamp,category",
    '"user_id","item_id","action","timestamp","category"',
    "user_id,item_id,action,timestamp,category,extra",
    "user_id,user_id,action,timestamp,category",
    "u1",
    ",,,,",
    '"","","","",""',
    'u1,i1,buy,1740960000,"toys, games"',
    'u1,i1,buy,1740960000,"toys, games",extra',
    " u1 ,\ti1,buy ,1740960000, toys ",
    '" u1",i1,"buy",+1740960000,"café "',
    "u1,i1,click,1740960000,back\\slash",
    'u1,i1,click,1740960000,"ends with \\"',
    "u1,i1,click,1740960000,toys ",
    "u1,i1,click,1740960000 ,toys",
    "u1,i1,click,1740960000,toys" + "," * 30_000,
    *(
        f"u2,i2,cart,{timestamp},toys"
        for timestamp in (
            "n/a",
            "1.0",
            " 17",
            "17 ",
            "-0",
            "-1",
            "1e3",
            "١٧",
            "0" * 30 + "17",
            2**63 - 1,
            2**63,
            -(2**63),
        )
    ),
    "u2,i2,cart,253402300799,toys",
    "u2,i2,cart,253402300800,toys",
]

EDGE_CASE_LOG_FIELDS = (
    [
        "2025-02-30",
        "2024-02-29",
        "1969-12-31",
        "1970-01-01",
        "9999-12-31",
        "2025-4-14",
        "2025/04/14",
        "0000-00-00",
    ],
    ["24:00:00", "23:59:59", "23:59:60", "7:00:00", "10:11", "00:00:00"],
    [
        "-",
        "/video/5",
        "http://shop.example",
        "http://shop.example?next=/video/8",
        "http:///x",
        "https://shop.example:8443/#/video/9",
        "https://shop.example//video/007",
        "https://shop.example/VIDEO/7",
        "HTTP://shop.example/video/7",
        "https://shop.example/video/list/video/3",
        "https://shop.example/video/٧",
        "https://shop.example/café?q=1/2",
    ],
    ["-", "-1", "3.5k", "0", "0000000007", "9999999999", "10000000000", "+5"],
    ["-", "2001:db8::1"],
)


def table(name: str, rows) -> pa.Table:
    """Build an Arrow table from `rows` using the schema of the input table `name`."""
    schema = SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(schema, row, strict=True)) for row in rows], pa.schema(schema)
    )


def write_tables(data_dir: Path, **rows) -> str:
    """Write all input tables to `data_dir` as Parquet. Tables missing from `rows` are written empty."""
    for name in SCHEMAS:
        pq.write_table(table(name, rows.get(name, [])), data_dir / f"{name}.parquet")
    return str(data_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate random rows for every input table."""
    rng = random.Random(seed)
    return {
        "user_behavior": generate_edge_case_events(rng, 4000, days=16),
        "behavior_feed": generate_edge_case_feed(rng, 1200),
        "behavior_lines": _number_lines(_generate_csv_files(rng)),
        "access_lines": _number_lines(
            {
                f"web-{n}/access.log": [_generate_log_line(rng) for _ in range(200)]
                for n in range(4)
            }
        ),
        "events": [_generate_app_event(rng) for _ in range(600)],
    }


def generate_edge_case_events(
    rng: random.Random, count: int, days: int, start: int = MONDAY
) -> list[tuple]:
    """Generate skewed events (about a third from one user) on or near the time boundaries the analyses use."""
    rows = []
    for _ in range(count):
        item = int(60 * rng.random() ** 3)
        timestamp = (
            start
            + rng.randrange(days) * DAY
            + rng.choice([0, 0, 60, 1800, 3600, 5400, DAY - 1800])
        )
        row = (
            _maybe_edge_case(
                rng,
                "guest" if rng.random() < 1 / 3 else f"u{int(150 * rng.random() ** 2)}",
                EDGE_CASE_TEXT,
            ),
            _maybe_edge_case(rng, f"i{item}", EDGE_CASE_TEXT),
            _maybe_edge_case(
                rng,
                rng.choice(
                    ["click", "click", "click", "collect", "cart", "buy", "buy"]
                ),
                EDGE_CASE_ACTIONS,
            ),
            _maybe_edge_case(
                rng, timestamp + rng.choice([-1, 0, 0, 1]), EDGE_CASE_TIMESTAMPS
            ),
            _maybe_edge_case(rng, f"c{item % 5}", EDGE_CASE_TEXT),
        )
        rows += [row] * rng.choice([1] * 9 + [3])
    return rows + [("guest", "i0", "click", start + (days - 1) * DAY + 7, "c0")] * (
        count // 20
    )


def generate_edge_case_feed(rng: random.Random, count: int) -> list[tuple]:
    """Generate out-of-order messages with duplicate deliveries and a few message ID collisions."""
    rows = []
    for index, event in enumerate(
        generate_edge_case_events(rng, count, days=4, start=MONDAY + 14 * DAY)
    ):
        message_id = index - (index % 50 == 1)
        for _ in range(rng.choice([1, 1, 1, 3])):
            rows.append((message_id, rng.randrange(9) * 10_000 + index, *event))
    return rows


def _maybe_edge_case(rng: random.Random, value, edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.08 else value


def _generate_csv_files(rng: random.Random) -> dict[str, list[str]]:
    def generate_lines(column_order):
        events = [
            (
                f"u{rng.randrange(9)}",
                f"i{rng.randrange(9)}",
                rng.choice(["click", "cart", "buy"]),
                str(timestamp),
                "toys",
            )
            for timestamp in rng.sample(range(MONDAY, MONDAY + 3 * DAY), 60)
        ]
        return [",".join(event[index] for index in column_order) for event in events]

    return {
        "plain.csv": generate_lines(range(5)) + EDGE_CASE_CSV_LINES,
        "day 1/with header.csv": [
            "user_id,item_id,action,timestamp,category",
            *generate_lines(range(5)),
        ],
        "_café.csv": [
            '"timestamp",user_id,item_id,category,action',
            *generate_lines([3, 0, 1, 4, 2]),
            *EDGE_CASE_CSV_LINES,
        ],
        "": [
            "",
            "timestamp,user_id,item_id,category,action",
            *generate_lines(range(5)),
        ],
    }


def _generate_log_line(rng: random.Random) -> str:
    valid_fields = (
        f"2025-04-1{rng.randrange(3)}",
        f"0{rng.randrange(10)}:15:30",
        f"https://shop.example/{rng.choice(['video', 'video', 'item'])}/{rng.randrange(12)}",
        str(rng.randrange(10_000)),
        f"192.0.2.{rng.randrange(9)}",
    )
    fields = [
        rng.choice(edge_cases) if rng.random() < 0.2 else value
        for value, edge_cases in zip(valid_fields, EDGE_CASE_LOG_FIELDS)
    ]
    fields = _maybe_edge_case(rng, fields, [[], fields[:4], [*fields, "extra"]])
    return (
        rng.choice(["", "", " \t"])
        + rng.choice([" ", "\t", " \t "]).join(fields)
        + rng.choice(["", "", "\t"])
    )


def _number_lines(files: dict[str, list[str]]) -> list[tuple]:
    lines = [
        (name, line_no, line)
        for name, content in files.items()
        for line_no, line in enumerate(content, start=1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(reversed(lines))]


def _generate_app_event(rng: random.Random) -> tuple:
    edge_case_props = [
        None,
        "",
        "not json",
        "{}",
        '{"k": "1"}',
        '{"k": 1.5}',
        '{"a": {"k": 1}}',
        '[{"k": 1}]',
        '{"K": 1}',
    ]
    return (
        rng.randrange(300),
        _maybe_edge_case(
            rng, datetime(2024, 1, 1) + timedelta(seconds=rng.randrange(5)), [None]
        ),
        _maybe_edge_case(rng, rng.randrange(40), [None]),
        rng.choice(["view", "click", "signup", "purchase", "error", None]),
        _maybe_edge_case(rng, f'{{"k": {rng.randrange(3)}}}', edge_case_props),
    )
