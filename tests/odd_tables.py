"""Small test tables covering edge cases. All values are synthetic, and malformed values are intentional."""

import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq

from clipledger.sources.schemas import OFFLINE_HEADER, ONLINE_HEADER
from tests.helpers import (
    LEDGER_ARROW_SCHEMA,
    LINES_ARROW_SCHEMA,
    UPDATES_ARROW_SCHEMA,
    make_arrow_table,
)

EDGE_CASE_IDS = [
    None,
    "",
    " ",
    " 7",
    "007",
    "7.0",
    "NULL",
    " null ",
    "fixed",
    "Fixed",
    "a,b",
    'say "hi"',
    "券7",
    "😀",
    "￮",
]
EDGE_CASE_DISCOUNTS = [
    None,
    "",
    "fixed",
    "0:4",
    "40:",
    ":6",
    "any:4",
    "9:12:2",
    "0,92",
    "8.5e-1",
]
EDGE_CASE_DISCOUNTS += [" 60 : 12 ", "80：10", "-25:5"]
EDGE_CASE_DISTANCES = [None, "", " 2", "4.0", "2.5", "-1", "-0", "25", "1e1", "1e999"]
EDGE_CASE_DISTANCES += ["far", "NaN", "3d", "３", "5.", "\t3"]
EDGE_CASE_DATES = [
    None,
    "",
    "2016052",
    "20160230",
    "20150229",
    "20160229",
    " 20160521",
    "2016-05-21",
    "00000101",
    "20991231",
]
EDGE_CASE_MERCHANT_IDS = [
    " 12 ",
    "+12",
    "0012",
    "-1",
    "12.0",
    '"12"',
    "",
    "null",
    "2147483647",
    "2147483648",
    "１２",
]
EDGE_CASE_NULL_MARKERS = ['"null"', " null ", "NULL", ""]

HOT_KEY_ROW = ("1", "1", "1", "20:5", "1", "20160510", None)
SCHEMAS = {
    "offline_ledger": LEDGER_ARROW_SCHEMA,
    "offline_unlabelled": LEDGER_ARROW_SCHEMA.remove(6),
    "offline_updates": UPDATES_ARROW_SCHEMA,
    "offline_lines": LINES_ARROW_SCHEMA,
    "online_lines": LINES_ARROW_SCHEMA,
}


def write_tables(data_dir, **tables):
    """Write the given tables to ``data_dir`` as Parquet files; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _maybe_edge_case(draw, default, edge_cases):
    return draw.choice(edge_cases) if draw.random() < 0.12 else default


def _generate_ledger_row(draw):
    distance = draw.randrange(11)
    received_date = date(2015, 12, 20) + timedelta(draw.randrange(205))
    purchase_date = received_date + timedelta(
        draw.choice([-1, 0, 1, 2, 3, 5, 8, 15, 15, 16, 40])
    )
    has_coupon = draw.random() < 0.75
    has_purchase = draw.random() < (0.7 - 0.06 * distance if has_coupon else 0.9)
    return (
        _maybe_edge_case(draw, str(draw.randrange(60)), EDGE_CASE_IDS),
        _maybe_edge_case(draw, str(draw.randrange(12)), EDGE_CASE_IDS),
        _maybe_edge_case(
            draw, str(draw.randrange(25)) if has_coupon else None, EDGE_CASE_IDS
        ),
        _maybe_edge_case(
            draw,
            draw.choice(["0.95", ".8", "20:5", "150:20", "37.5:2.5"]),
            EDGE_CASE_DISCOUNTS,
        ),
        _maybe_edge_case(draw, str(distance), EDGE_CASE_DISTANCES),
        _maybe_edge_case(
            draw, f"{received_date:%Y%m%d}" if has_coupon else None, EDGE_CASE_DATES
        ),
        _maybe_edge_case(
            draw, f"{purchase_date:%Y%m%d}" if has_purchase else None, EDGE_CASE_DATES
        ),
    )


def _ledger(draw):
    rows = [_generate_ledger_row(draw) for _ in range(1500)]
    duplicate_key_rows = [
        row[:3] + _generate_ledger_row(draw)[3:5] + row[5:6] + (None,)
        for row in rows[:80]
    ]
    rows += (
        duplicate_key_rows
        + rows[40:120]
        + [(None,) * 7] * 2
        + [("2", "3", "two\nlines", "\\", "1", "20160601", "20160601")]
    )
    rows += [HOT_KEY_ROW] * (len(rows) // 2)
    draw.shuffle(rows)
    return rows


def _generate_updates(draw, ledger_rows):
    receipts = draw.sample(ledger_rows, 150) + [
        _generate_ledger_row(draw) for _ in range(40)
    ]
    updates = []
    for update_id in draw.sample(range(10**10, 10**10 + 400), 400):
        receipt = draw.choice(receipts)
        new_values = _generate_ledger_row(draw)
        purchase_date = draw.choice([receipt[5], new_values[6], None])
        updates.append(
            (
                update_id,
                datetime(2016, 7, draw.randint(1, 3)),
                *receipt[:3],
                *new_values[3:5],
                receipt[5],
                purchase_date,
            )
        )
    return updates + draw.choices(updates, k=60)


def _generate_online_line(draw):
    row = _generate_ledger_row(draw)
    user_id, _, coupon_id, discount, _, received_date, purchase_date = (
        "null" if value is None else value for value in row
    )
    merchant_id = _maybe_edge_case(
        draw, str(draw.choice([1, 1, draw.randrange(40)])), EDGE_CASE_MERCHANT_IDS
    )
    line = ",".join(
        [
            user_id,
            merchant_id,
            "1",
            _maybe_edge_case(draw, coupon_id, EDGE_CASE_NULL_MARKERS),
            discount,
            received_date,
            purchase_date,
        ]
    )
    return _maybe_edge_case(
        draw,
        line,
        [
            "",
            "  ",
            "1,2,3",
            ONLINE_HEADER,
            f"{ONLINE_HEADER},",
            f'{line},"till 4, upstairs"',
        ],
    )


def _generate_offline_line(draw):
    def format_csv_field(value):
        if value is None or '"' in value:
            return draw.choice(["null", '"null"', ""])
        return (
            f'"{value}"'
            if value == "" or "," in value or draw.random() < 0.2
            else value
        )

    fields = [format_csv_field(value) for value in _generate_ledger_row(draw)]
    malformed_lines = [
        "",
        "  ",
        OFFLINE_HEADER,
        ",,",
        "#1,2",
        ",".join(fields[:6]),
        ",".join(fields[:2]),
        ",".join(fields * 2),
    ]
    return _maybe_edge_case(draw, ",".join(fields), malformed_lines)


def _generate_file_lines(draw, line_counts, header, generate_line):
    lines_by_file = {
        file_name: [header, *(generate_line(draw) for _ in range(num_lines))]
        for file_name, num_lines in line_counts.items()
    }
    return [
        (file_name, line_number, line)
        for file_name, lines in lines_by_file.items()
        for line_number, line in enumerate(lines, start=1)
    ]


def _generate_tables():
    rng = random.Random(7)
    ledger_rows = _ledger(rng)
    online_line_counts = {
        "week 1.csv.gz": 900,
        "week+2 [50%].csv.gz": 400,
        "_周3": 300,
        "empty.csv.gz": 0,
    }
    online_lines = _generate_file_lines(
        rng, online_line_counts, ONLINE_HEADER, _generate_online_line
    )
    offline_lines = _generate_file_lines(
        rng,
        {"a.csv": 300, "b=1/c.csv.gz": 100, "empty.csv": 0},
        OFFLINE_HEADER,
        _generate_offline_line,
    )
    return {
        "offline_ledger": ledger_rows,
        "offline_unlabelled": [_generate_ledger_row(rng)[:6] for _ in range(400)]
        + [HOT_KEY_ROW[:6]] * 200
        + [
            ("new", "new", "new", "1e100:1", "1e100", "soon"),
            ("1", "new", "1", None, None, "20160701"),
        ],
        "offline_updates": _generate_updates(rng, ledger_rows),
        "offline_lines": rng.sample(offline_lines, len(offline_lines)),
        "online_lines": [
            *online_lines,
            ("views.csv.gz", 1, "5,999,0,null,null,null,null"),
        ],
    }


TABLES = _generate_tables()
