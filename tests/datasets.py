"""Generators for adversarial and empty input tables. All edge-case values are synthetic."""

import random
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from starloom.sources.tables import SCHEMAS, table_path

NON_NULL_COLUMNS = {"received_at", "run_status", "started_at", "target_table"}

# Columns to skew by assigning a single value to a third of the rows.
HOT_KEY_COLUMNS = {
    "order_extract": ["order_item_id", "order_id", "customer_id", "product_card_id"],
    "wh_fact_orders": [
        "order_id",
        "customer_sk",
        "product_sk",
        "date_id",
        "geography_id",
    ],
    "wh_dim_customer": ["customer_id"],
}

EDGE_CASE_STRINGS = [
    "",
    " ",
    "a|b",
    "É",
    "é ",
    "\U0001f4e6",
    "￮",
    "it's \\",
    "HTTPS://x",
    "x" * 201,
]
EDGE_CASE_DOUBLES = [
    *(float(literal) for literal in ("nan", "inf", "-inf")),
    *(0.0, -0.0, 0.29, 0.005, -1.005, 2.675, 0.00005, 1e-7, 725.5),
    *(99.99994, 99.99995, 99999999.994, -99999999.995, 9999999999.995, 1e22),
]
EDGE_CASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 2, 29),
    datetime(2024, 3, 28),
    datetime(2024, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 1, 1),
    datetime(2019, 6, 1),
]
EDGE_CASE_CSV_FIELDS = [
    *(
        b"",
        b'""',
        b"NA",
        b'"N/A"',
        b"na",
        b" ",
        b'"a,b"',
        b'"say ""hi"", ok"',
        b'5" nail',
        b'a""b',
    ),
    *(b'"a"b', b'"open', b"x,y", b"\xe9\xff\x85"),
    *(b'"12,50"', b"007", b"-3", b"4.0", b"1e3", b"12f"),
    *(
        b"9999999999999999999",
        b"2/30/2026 1:00",
        b"2/28/2026 24:00",
        b"03/08/2026 02:30",
    ),
    *(b"3/8/26 2:30", b"3/8/2026 2:3", b"3/8/2026 2:30:00"),
    b'"' + b'long, ""text"" ' * 2000 + b'"',
]


def _edge_case_values(dtype):
    if pa.types.is_decimal(dtype):
        step = Decimal(1).scaleb(-dtype.scale)
        max_value = Decimal(10) ** (dtype.precision - dtype.scale) - step
        return [Decimal(0), step, -step, max_value, -max_value]
    return {
        pa.string(): EDGE_CASE_STRINGS,
        pa.float64(): EDGE_CASE_DOUBLES,
        pa.timestamp("us"): EDGE_CASE_TIMESTAMPS,
        pa.int32(): [0, -1, 2, 2**31 - 1, -(2**31)],
        pa.int64(): [0, -7, 2**53 + 1],
    }[dtype]


def _corrupt_cells(rows, table_name, schema, rng):
    for column in HOT_KEY_COLUMNS.get(table_name, []):
        hot_key = rows[len(rows) // 2][column]
        for row in rng.sample(rows, len(rows) // 3):
            row[column] = hot_key
    for column in list(schema)[1:]:
        edge_cases = _edge_case_values(column.type)
        for row in rows:
            random_value = rng.random()
            if random_value < 0.03 and column.name != "high_water":
                row[column.name] = rng.choice(edge_cases)
            elif random_value < 0.06 and column.name not in NON_NULL_COLUMNS:
                row[column.name] = None


def _corrupt_calendar(rows, rng):
    for row in rng.sample(rows, len(rows) // 10):
        row.update(
            rng.choice([{"month": 13}, {"quarter": 9}, {"month_name": "May   "}])
        )
    del rows[400:420]


def _corrupt_files(rows, rng):
    """Corrupt CSV fields, interleave lines across files and add special characters to filenames."""
    rows.sort(key=lambda row: row["line_id"])
    seen_files = set()
    for row, line_id in zip(rows, rng.sample(range(1000, 10**12), len(rows))):
        if row["file_name"] not in seen_files:
            seen_files.add(row["file_name"])
            row["line_id"] = -len(seen_files)
            continue
        row["line_id"] = line_id
        if b'"' not in row["raw_line"]:
            fields = row["raw_line"].split(b",")
            for position in (rng.randrange(4), *rng.choices(range(len(fields)), k=3)):
                fields[position % len(fields)] = rng.choice(EDGE_CASE_CSV_FIELDS)
            row["raw_line"] = b",".join(fields[: rng.choice([3, 99, 99, 99, 99])])
    for row in rows:
        row["file_name"] = row["file_name"].replace("2026-03", "März 100%+/a=b")
    rows.append({"line_id": -100, "file_name": rows[0]["file_name"], "raw_line": b""})
    rows.append({"line_id": -101, "file_name": "_blank.csv", "raw_line": b""})


def write_adversarial_tables(source_dir, output_dir, seed=1):
    """Copy the tables, injecting nulls, extreme values and hot keys, and shuffling row order."""
    rng = random.Random(seed)
    for name in SCHEMAS:
        table = pq.read_table(table_path(source_dir, name))
        rows = table.to_pylist()
        if name == "wh_dim_date":
            _corrupt_calendar(rows, rng)
        elif name == "extract_csv_lines":
            _corrupt_files(rows, rng)
        else:
            _corrupt_cells(rows, name, table.schema, rng)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), table_path(str(output_dir), name)
        )
    return str(output_dir)


def write_empty_tables(source_dir, output_dir):
    """Write empty tables with the same schemas as the source tables."""
    for name in SCHEMAS:
        schema = pq.read_schema(table_path(source_dir, name))
        pq.write_table(schema.empty_table(), table_path(str(output_dir), name))
    return str(output_dir)
