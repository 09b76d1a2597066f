"""Small input tables with a high proportion of edge cases.

All data is synthetic, including the deliberately malformed lines.
"""

import random
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from policymart.schemas import (
    CUSTOMER_FEED,
    FEEDS,
    FLAG_FEED,
    INPUT_SCHEMAS,
    POLICY_FEED,
    Feed,
)

GROUP_ACCOUNT = "0000000001"
CUSTOMERS = [
    GROUP_ACCOUNT,
    "a",
    "A",
    "a ",
    "Ñandú",
    "",
    *(f"{n:04d}" for n in range(2, 70)),
]
MONTHS = [f"2010{month:02d}" for month in range(1, 13)]
INVALID_MONTHS = ["200912", "201101", "", "20101", "2010/05", "201013"]

# Field kind -> (typical values, edge cases).
VALUES = {
    "agency_code": (["0001", "0002", "0003"], ["", "9999", "1", None, "X" * 300]),
    "segment_code": (["100000", "999999"], ["", "777777", "100000 ", None]),
    "sex": (["M", "F"], ["X", "X", "m", "", "MASC", None]),
    "age": (
        ["11", "12", "25", "26", "44", "65", "66", "96", "97"],
        ["", " ", " 41 ", "0", "-3", "+30", "4.5", "1234567890", "\t7", "n/d", None],
    ),
    "geo_code": (
        ["0101001", "0101002", "1501001", "0202001"],
        ["01", "0810003", "", "777", None],
    ),
    "status_code": (["A", "C", "P"], ["", "a", "ACTIVO", None]),
    "product_code": (["0001", "0002", "0003", "0004"], ["9901", "", "1", None]),
    "channel_code": (["01", "02", "03"], ["00", "07", "003", None]),
    "currency": (["PEN", "PEN", "USD"], ["EUR", "pen", "PEN ", "", None]),
    "date": (
        [
            "01/01/2010",
            "31/01/2010",
            "2/3/2010",
            "01/12/2010",
            "01/01/2011",
            "1/4/2011",
        ],
        [
            "",
            " 02/03/2010 ",
            "31/02/2010",
            "2010-01-01",
            "1/1/0000",
            "1/1/10",
            "2/4/2011",
            None,
        ],
    ),
    "amount": (
        ["10.00", "10.01", "33.33", "1000.00", "1000.01", "7000.00"],
        ["0.00", "-5.55", "0.01", "999999.99", "10000.01", None],
    ),
    "flag": (["0", "1"], ["", "S", "10", None]),
}
DELIVERED_VALUES = {
    "agency_code": ["7", " 12", "12345", "3 "],
    "sex": ["f ", "ñ"],
    "geo_code": ["", "  ", "101001", "1", "1501001 "],
    "status_code": ["pension", " A", "€"],
    "product_code": ["2", "000003", " 4"],
    "channel_code": ["3", ""],
    "currency": ["usd ", "NULL", '"PEN'],
    "amount": [
        "",
        " ",
        " 1.005 ",
        "-1.005",
        "+2",
        "1,5",
        "5.",
        ".5",
        "1e3",
        "1234567890123",
    ],
    "flag": ["1.00", " 1", "sí"],
}
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp": pa.timestamp("us", "UTC"),
}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        "agency_master": [
            ("0001", "NORTE"),
            ("0002", None),
            ("0003", "NORTE"),
            ("0007", ""),
        ],
        "segment_master": [("100000", "CARTERA", "PERSONAS")],
        "district_master": [
            ("0101001", "COSTA", "RÍO", "PUENTE"),
            ("0101002", "COSTA", "RÍO", "PUENTE"),
            ("1501001", "COSTA", None, ""),
            ("0202001", "SIERRA", "RÍO", "PEÑA"),
            ("0810003", "SELVA", "LAGO", "ISLA"),
        ],
        "product_master": [
            (f"000{n}", f"SEGURO {n}" if n > 1 else None) for n in range(1, 6)
        ],
        "agency_master_next": [("0001", "Norte"), ("0002", None), ("3", "NORTE")],
        "segment_master_next": [
            ("999999", "SEGMENTO FALTANTE EN EMPRESAS", "EMPRESAS")
        ],
        "district_master_next": [
            ("0101001", "COSTA", "RÍO", "PUENTE"),
            ("1501001", "COSTA", "", ""),
        ],
        "product_master_next": [("0001", ""), ("0002", "SEGURO 2"), ("0009", None)],
    }
    for feed in FEEDS:
        tables[feed.history] = _history(rng, feed)
        tables[feed.table] = _generate_delivery(rng, feed)
    tables[POLICY_FEED.history] += _weekly_renewals()
    tables["landing_lines"] = _landing_file_rows(tables)
    return tables


def write_tables(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every input table to ``folder`` as Parquet. Those not in ``tables`` are left empty."""
    for table, schema in INPUT_SCHEMAS.items():
        columns = dict(column.split() for column in schema.split(", "))
        arrow_schema = pa.schema(
            {name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}
        )
        records = [
            dict(zip(columns, row, strict=True)) for row in tables.get(table, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema), folder / f"{table}.parquet"
        )
    return str(folder)


def _field_kind(feed: Feed, field: str) -> str:
    if field in feed.amounts:
        return "amount"
    return (
        "date"
        if field.endswith("_date")
        else "flag" if field.startswith("flag_") else field
    )


def _random_row(
    rng: random.Random, feed: Feed, customer: str, month: str, is_raw: bool
) -> list:
    def sample_value(kind: str):
        typical, edge_cases = VALUES[kind]
        if is_raw:
            edge_cases = [
                v for v in edge_cases if v is not None
            ] + DELIVERED_VALUES.get(kind, [])
        text = rng.choice(edge_cases if rng.random() < 0.12 else typical)
        return Decimal(text) if kind == "amount" and text and not is_raw else text

    key = {"customer_id": customer, "snapshot_month": month}
    return [
        key[field] if field in key else sample_value(_field_kind(feed, field))
        for field in feed.fields
    ]


def _random_row_count(rng: random.Random, feed: Feed, customer: str) -> int:
    if feed == POLICY_FEED:
        return 30 if customer == GROUP_ACCOUNT else rng.choice([0, 0, 1, 1, 2, 3])
    return rng.choice([0, 1, 1, 1, 1, 1, 1, 2])


def _history(rng: random.Random, feed: Feed) -> list[tuple]:
    rows = []
    for index, customer in enumerate(CUSTOMERS):
        months = MONTHS[index % 4 * (index % 3) : 12 - index % 5 * (index % 2)]
        for month in months + (INVALID_MONTHS if index % 9 == 0 else []):
            count = _random_row_count(rng, feed, customer)
            rows += [
                tuple(_random_row(rng, feed, customer, month, False))
                for _ in range(count)
            ]
    return rows + rng.sample(rows, 20)


def _weekly_renewals() -> list[tuple]:
    """Build a renewal chain of 40 weekly terms, plus two terms that merge into it partway."""
    days = [date(2010, 1, 4) + timedelta(weeks=week) for week in range(41)]
    terms = [
        *zip(days, days[1:]),
        (date(2009, 6, 1), days[5]),
        (date(2010, 1, 5), days[30]),
    ]
    policy = ("0002", "201006", "0005", "01", "PEN")
    return [
        (*policy, f"{start:%d/%m/%Y}", f"{end:%d/%m/%Y}", Decimal(1), None, None)
        for start, end in terms
    ]


def _generate_delivery(rng: random.Random, feed: Feed) -> list[tuple]:
    lines = [
        ";".join(_random_row(rng, feed, customer, month, True))
        for month in ("201011", "201012")
        for customer in CUSTOMERS
        for _ in range(_random_row_count(rng, feed, customer))
    ]
    edge_months = [
        "201009",
        "201010",
        "201010",
        " 201011",
        "2010-11",
        "201000",
        "",
        "201102",
    ]
    lines += [
        ";".join(_random_row(rng, feed, f"000{n}", m, True))
        for m in edge_months
        for n in (4, 6, 8)
    ]
    lines += [*rng.sample(lines, 15), "", "TOTAL;9", lines[0] + ";", lines[1] + ";x;y"]
    stem = feed.file_pattern.removesuffix("*.csv")
    file_names = [
        f"{stem}_1.csv",
        f"{stem} 2+[é]%.csv",
        f"{stem}_3.csv",
        f"{stem}_4.csv",
    ]
    # Arrival times interleave across feeds, and each feed's last two files share a timestamp.
    hour_offsets = {
        CUSTOMER_FEED: (0, 30, 99, 99),
        POLICY_FEED: (50, 1, 70, 70),
        FLAG_FEED: (2, 3, 9, 9),
    }
    rows = []
    for index, line in enumerate(lines):
        fields = line.split(";", len(feed.fields) - 1)
        fields += [None] * (len(feed.fields) - len(fields))
        line_no, file_index = divmod(index, len(file_names))
        arrived_at = datetime(2010, 12, 1, 23, tzinfo=UTC) + timedelta(
            hours=hour_offsets[feed][file_index]
        )
        rows.append((*fields, file_names[file_index], line_no + 2, arrived_at))
    return rows


def _landing_file_rows(tables: Mapping[str, Sequence[tuple]]) -> list[tuple]:
    files = {"notas.txt": ["x" * 5000, "a;b"]}
    for feed in FEEDS:
        n_fields, stem = len(feed.fields), feed.file_pattern.removesuffix("*.csv")
        lines = [
            ";".join(f for f in row[:n_fields] if f is not None)
            for row in tables[feed.table]
        ]
        valid_lines = [
            ";".join(["€Ñ" * 25, "NULL", ' "q ', *[""] * (n_fields - 3)])
        ] * 2
        files |= {
            f"{stem}_mixed.csv": ["HEADER", *lines, "", "   "],
            f"{stem.lower()} (2).CSV": [valid_lines[0], *valid_lines],
            f"{stem}_blank_header.csv": ["", *valid_lines],
            f"{stem}_wide.csv": ["HEADER", "x" + valid_lines[0]],
            f"{stem}.csv": ["HEADER"],
            f"{stem}.csv.bak": ["HEADER", *valid_lines],
            f"copia_{stem}.csv": ["HEADER", *valid_lines],
            f"year=2010/{stem}_old.csv": ["HEADER", *valid_lines],
            f"{stem}_folder.csv/{stem}_inner.csv": ["HEADER", *valid_lines],
        }
    return [
        (path, line_no, line)
        for path, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
