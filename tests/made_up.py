"""Build test rows and data directories. All names, amounts and malformed lines are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, FloatType, IntegerType

from tallystar.operators.frames import create_local_df
from tallystar.retail import (
    CUSTOMER,
    FACT,
    LINE_FEED,
    LOCATION,
    ORDER_LINES,
    PRODUCT,
    SHIPPING,
)
from tallystar.schema import Field, Table
from tallystar.sources.csv_files import EXPORT_LINES

_INFERRED_TYPE_OVERRIDES = {
    "sales": IntegerType(),
    "discount": IntegerType(),
    "profit": FloatType(),
    "shipping_cost": FloatType(),
}
INFERRED_ORDER_LINES = Table(
    "order_lines",
    tuple(
        Field(f.name, _INFERRED_TYPE_OVERRIDES.get(f.name, f.type))
        for f in ORDER_LINES.fields
    ),
)

TABLES = {
    "order_lines": ORDER_LINES,
    "export_lines": EXPORT_LINES,
    "trial_import": INFERRED_ORDER_LINES,
    "stray_import": INFERRED_ORDER_LINES,
    "mart_fact": FACT,
    "mart_customer": CUSTOMER,
    "mart_product": PRODUCT,
    "mart_location": LOCATION,
    "mart_shipping": SHIPPING,
    "line_feed": LINE_FEED,
}

_DEFAULT_LINE = {
    "order_id": "A",
    "order_date": "2014-03-01",
    "ship_date": "2014-03-03",
    "ship_mode": "Road",
    "customer_id": "C1",
    "customer_name": "Ana",
    "segment": "Household",
    "city": "Porto",
    "state": "North",
    "country": "Lusia",
    "region": "Heartland",
    "market": "West",
    "product_id": "P1",
    "category": "Furniture",
    "sub_category": "Desks",
    "product_name": "Desk",
    "sales": "100",
    "quantity": 1,
    "discount": "0.1",
    "profit": "10",
    "shipping_cost": "5",
    "order_priority": "Normal",
}

HEADER = ",".join(name.title().replace("_", ".") for name in ORDER_LINES.columns)


def line(row_id, **overrides) -> dict:
    """Build an order line from defaults and overrides. Dates and decimals may be passed as strings."""
    row = {"row_id": row_id} | _DEFAULT_LINE | overrides
    for field in ORDER_LINES.fields:
        if row[field.name] is not None and isinstance(
            field.type, (DateType, DecimalType)
        ):
            row[field.name] = (
                date.fromisoformat if field.type == DateType() else Decimal
            )(str(row[field.name]))
    return row


def message(
    message_id, row_id, minute=0, is_cancelled=False, delay=timedelta(0), **overrides
) -> dict:
    changed_at = datetime(2015, 1, 1) + timedelta(minutes=minute)
    envelope = {
        "message_id": message_id,
        "changed_at": changed_at,
        "received_at": changed_at + delay,
    }
    return envelope | {"is_cancelled": is_cancelled} | line(row_id, **overrides)


def csv_line(row_id, **overrides) -> str:
    """Build a CSV line matching ``HEADER``. Overrides are written verbatim, without quoting."""
    return ",".join(
        str(value)
        for value in ({"row_id": row_id} | _DEFAULT_LINE | overrides).values()
    )


def make_df(
    spark: SparkSession, rows: list[dict], table: Table = ORDER_LINES
) -> DataFrame:
    return create_local_df(
        spark, [[row[name] for name in table.columns] for row in rows], table.schema
    )


def make_numbered_lines(files: dict[str, list[str]]) -> list[dict]:
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def write_csv_files(output_dir: Path, rows: list[dict]) -> str:
    """Write numbered lines to CSV files. Rows must already be in line order."""
    output_dir.mkdir(exist_ok=True)
    for name in {row["file_name"] for row in rows}:
        content = "".join(
            f"{row['line_text']}\n" for row in rows if row["file_name"] == name
        )
        (output_dir / name).write_bytes(content.encode())
    return str(output_dir)


def write_table(path: Path, rows: list[dict], table: Table) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(table.schema)), path)


def write_data_folder(output_dir: Path, **tables: list[dict]) -> str:
    """Write one Parquet file per table in ``TABLES``. Omitted tables are written empty."""
    for name, table in TABLES.items():
        write_table(output_dir / f"{name}.parquet", tables.get(name, []), table)
    return str(output_dir)


# Near-duplicate strings, and strings whose sort order differs between code points, UTF-16 code units and collations.
_WORDS = [
    "",
    " ",
    "Zed",
    "zed",
    "ZED ",
    "z  ed",
    "Z ed",
    "Évora",
    "E\u0301vora",
    "\uff5e",
    "📦",
    'a "b", c',
]
_AMOUNTS = [
    "0",
    "0.0040",
    "0.0050",
    "1.0050",
    "7.5",
    "100",
    "100",
    "16777.2161",
    "99999999.9999",
]
_DISCOUNTS = ["-0.2", "-0.1", "0", "0.0001", "0.5", "0.5001", "0.7", "1"]
_DAYS = [
    "2011-01-01",
    "2012-02-29",
    "2013-03-01",
    "2013-12-31",
    "2014-01-01",
    "2014-03-31",
    "2014-12-31",
    "2015-01-01",
]
_BAD_DATE_KEYS = [
    0,
    -20140101,
    1010101,
    20130229,
    20140231,
    20141301,
    20140100,
    2**31 - 1,
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate small tables with nulls, duplicates, ties, extreme values and orphan keys, skewed to one customer."""
    rng = random.Random(seed)
    lines = _generate_edge_case_lines(rng, range(1, 701))
    trial_rows = [
        _with_inferred_types(row)
        for row in rng.sample(lines, 90)
        + _generate_edge_case_lines(rng, range(900, 905))
    ]
    mart, existing_lines = _generate_edge_case_mart(rng)
    return {
        "order_lines": lines,
        "trial_import": trial_rows,
        "stray_import": rng.sample(trial_rows, len(trial_rows)),
        "export_lines": _generate_edge_case_files(rng),
        "line_feed": _generate_edge_case_feed(rng, existing_lines),
        **mart,
    }


def _random_line(rng: random.Random, row_id: int) -> dict:
    customer = 0 if rng.random() < 1 / 3 else rng.randrange(30)
    product = rng.randrange(40)
    order_date = date.fromisoformat(rng.choice(_DAYS))
    return line(
        row_id,
        order_id=f"O{rng.randrange(4) if rng.random() < 0.25 else rng.randrange(260)}",
        order_date=order_date,
        ship_date=order_date + timedelta(rng.choice([-2, 0, 1, 40])),
        ship_mode=rng.choice(["Air", "air", "Road"]),
        customer_id=f"C{customer}",
        customer_name=_WORDS[customer % len(_WORDS)],
        segment=["Household", "Enterprise", "Studio"][customer % 3],
        city=rng.choice(_WORDS),
        state=rng.choice(["", "North"]),
        country=rng.choices(["Lusia", "Ébria", "Zembla"], [10, 9, 1])[0],
        region=rng.choice(["Heartland", "North Coast", "Isles"]),
        market=rng.choice(["West", "East"]),
        product_id=f"P{product}",
        category=["Furniture", "Devices", ""][product % 3],
        sub_category=f"Kind {product % 6}",
        product_name=f"Item {product + (product < 20 and rng.random() < 0.3)}",
        sales="0" if product % 3 == 2 else rng.choice(_AMOUNTS),
        quantity=rng.randrange(5),
        discount=rng.choice(_DISCOUNTS),
        profit=rng.choice(["-", ""]) + rng.choice(_AMOUNTS),
        shipping_cost=rng.choice(_AMOUNTS[:6]),
        order_priority=rng.choice(["Normal", "Urgent"]),
    )


def _generate_edge_case_lines(rng: random.Random, row_ids) -> list[dict]:
    rows = [_random_line(rng, row_id) for row_id in row_ids]
    for row in rows:
        if row["customer_id"] in ("C3", "C4") and rng.random() < 0.3:
            row[rng.choice(["customer_name", "segment"])] = "Other"
        row.update({name: None for name in row if rng.random() < 0.008})
    duplicates = rng.sample(rows, len(rows) // 40)
    return (
        rows
        + duplicates
        + [
            _random_line(rng, row["row_id"])
            for row in rng.sample(rows, len(rows) // 70)
        ]
    )


def _with_inferred_types(row: dict) -> dict:
    converters = {
        "sales": round,
        "discount": round,
        "profit": float,
        "shipping_cost": float,
    }
    return row | {
        name: convert(row[name])
        for name, convert in converters.items()
        if row[name] is not None
    }


def _generate_edge_case_mart(
    rng: random.Random,
) -> tuple[dict[str, list[dict]], list[dict]]:
    rows = [_random_line(rng, 2**33 + offset) for offset in range(700)]
    customers = {row["customer_id"]: row for row in rows if row["customer_id"] != "C5"}
    tables = {"mart_customer": list(customers.values())}
    facts = [dict(row) for row in rows]
    for name, table in (
        ("mart_product", PRODUCT),
        ("mart_location", LOCATION),
        ("mart_shipping", SHIPPING),
    ):
        members = {}
        for fact in facts:
            fact[table.primary_key] = 2**32 + 3 * len(members)
            member = members.setdefault(
                tuple(fact[column] for column in table.attributes), fact
            )
            fact[table.primary_key] = member[table.primary_key]
        # Drop the member with the highest surrogate key, leaving an orphan fact key that the dimension must not reuse.
        tables[name] = list(members.values())[:-1]
    for fact in facts:
        for role in ("order_date", "ship_date"):
            fact[f"{role}_key"] = (
                rng.choice(_BAD_DATE_KEYS)
                if rng.random() < 0.04
                else int(f"{fact[role]:%Y%m%d}")
            )
    return tables | {"mart_fact": facts}, rows


def _generate_edge_case_feed(
    rng: random.Random, existing_lines: list[dict]
) -> list[dict]:
    delays = [
        timedelta(0),
        timedelta(hours=1),
        timedelta(hours=1, microseconds=1),
        timedelta(days=400),
    ]
    messages = []
    for message_id in rng.sample(range(1, 1000), 260):
        payload = dict(
            rng.choice(existing_lines) if rng.random() < 0.7 else _random_line(rng, 0)
        )
        if rng.random() < 0.2:
            payload[
                rng.choice(
                    [
                        "customer_id",
                        "customer_name",
                        "segment",
                        "product_name",
                        "city",
                        "ship_mode",
                    ]
                )
            ] = "New"
        payload.update(
            {name: None for name in payload if rng.random() < 0.01},
            row_id=2**33 + rng.randrange(640, 760),
        )
        minute = rng.randrange(6) * 700
        is_cancelled = rng.random() < 0.2
        delay = rng.choice(delays)
        messages.append(
            message(
                message_id,
                **payload,
                minute=minute,
                is_cancelled=is_cancelled,
                delay=delay,
            )
        )
    return messages + rng.choices(messages, k=40)


def _format_csv_row(values, quoting=csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="", quoting=quoting).writerow(values)
    return buffer.getvalue()


def _generate_edge_case_files(rng: random.Random) -> list[dict]:
    shuffled_columns = rng.sample(ORDER_LINES.columns, len(ORDER_LINES.columns))
    edge_case_values = {
        "row_id": [
            "9223372036854775807",
            "9223372036854775808",
            "-0",
            "+1",
            "1.0",
            "١٢",
        ],
        "order_id": [
            "📦" * 20,
            "x" * 21,
            '"' + '""' * 20 + '"',
            '"' + '""' * 21 + '"',
            '""',
            " A ",
        ],
        "order_date": [
            "2012-02-29",
            "2013-02-29",
            "0000-01-01",
            "2014-3-1",
            "2014-03-01 ",
            "2014-03-01T00",
        ],
        "product_name": [
            '"' + 'long, ""text"" ' * 3000 + '"',
            'a"b',
            '"a"b',
            '"open',
            ' "a"',
            "back\\slash",
        ],
        "sales": [
            "99999999.99994",
            "99999999.99995",
            "-0.00005",
            "0" * 50 + "1.5" + "0" * 50,
            "9" * 50,
        ],
        "profit": ["1e3", '"12,5"'],
        "quantity": ["-2147483648", "2147483648", " 1", "n/a"],
        "discount": ["9.99994", "9.99995", ".5", "5.", "20%", '"0.25"'],
    }
    edge_case_rows = [
        {"customer_id": "V", name: value}
        for name, values in edge_case_values.items()
        for value in values
    ]
    files = {
        "plain.csv": [
            HEADER,
            *(
                _format_csv_row(row.values())
                for row in _generate_edge_case_lines(rng, range(1, 121))
            ),
        ],
        "shuffled.csv": [
            "\ufeff"
            + _format_csv_row(
                [
                    "记录数",
                    *(f" {name.upper()}!" for name in shuffled_columns),
                    "",
                    "Year",
                    "year",
                ],
                csv.QUOTE_ALL,
            ),
            *(
                _format_csv_row(
                    [1, *(row[name] for name in shuffled_columns), "", "x", "y"],
                    csv.QUOTE_ALL,
                )
                for row in _generate_edge_case_lines(rng, range(200, 240))
            ),
        ],
        "values.csv": [
            HEADER,
            *(
                csv_line(**{"row_id": 300 + n} | row)
                for n, row in enumerate(edge_case_rows)
            ),
        ],
        "shapes.csv": [
            HEADER,
            "",
            HEADER,
            csv_line(400) + ",",
            csv_line(401)[:40],
            csv_line(402) + ',"x',
            "," * 22,
        ],
        "late_fraction.csv": [
            HEADER,
            *[csv_line(500, discount=0)] * 99,
            csv_line(501),
            csv_line(502, sales="1.25"),
        ],
        "lacks_a_column.csv": [HEADER.replace("Sales", "Sale"), csv_line(600)],
        "repeats_a_column.csv": [HEADER + ",order date", csv_line(601) + ",2014-01-01"],
        "broken_header.csv": ['"' + HEADER, csv_line(602)],
        "empty_header.csv": ["\ufeff", csv_line(603)],
        "only_a_header.csv": [HEADER],
    }
    return [
        *make_numbered_lines(files),
        {"file_name": "no_header.csv", "line_no": 2, "line_text": csv_line(604)},
    ]
