"""Test the raw order file jobs against a reference parser built on Python's csv module."""

import csv
import re
from collections import Counter, defaultdict
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime
from functools import cache
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq

from starloom.model import (
    DIMENSIONS,
    FACT_ORDERS,
    ORDER_COLUMNS,
    ORDER_TIME,
    REJECTED_RECORDS,
    SHIPPING_TIME,
    STAGED_ORDERS,
    UNSTAGED_COLUMNS,
)
from starloom.reports.export import MART_REPORTS
from starloom.sources.tables import table_path
from starloom.sql_definitions import load_definition
from starloom.staging.inspection import MALFORMED_RECORDS
from starloom.star.schema import export_name
from tests.helpers import (
    assert_matches_definition,
    assert_same_rows,
    parametrize_jobs,
    run_sql,
    table_rows,
)


@dataclass
class RawRecord:
    file_name: str
    line_id: int
    line_no: int
    raw_line: bytes
    problem: str | None
    text: dict

    @property
    def accepted(self):
        return self.problem in (None, "short_record")

    def value(self, column):
        text = self.text.get(column)
        dtype = ORDER_COLUMNS.get(column, "string")
        try:
            return (
                text if text is None or dtype == "string" else parse_value(text, dtype)
            )
        except ValueError:
            return None


def parse_value(text, dtype):
    if dtype == "double":
        return float(text)
    if dtype == "timestamp_ntz":
        return (
            datetime.strptime(text, "%m/%d/%Y %H:%M")
            if re.search(r":\d\d$", text)
            else None
        )
    number = int(re.sub(r"\.0*$", "", text))
    return number if abs(number) < 2 ** (31 if dtype == "int" else 63) else None


def split(raw_line):
    """Parse a CSV line into fields, or return None if it has an unclosed quote."""
    rows = list(csv.reader([raw_line.decode("latin-1") + "\n", "next"]))
    return rows[0] if len(rows) == 2 else None


def clean(name):
    return re.sub(r"[()/]", "", name.strip().lower().replace(" ", "_"))


@cache
def read_files(data_dir):
    """Return each file's raw header and line count, plus all data records in order."""
    headers, line_counts, records = {}, Counter(), []
    for line in sorted(
        table_rows(data_dir, "extract_csv_lines"), key=lambda row: row["line_id"]
    ):
        file_name = line["file_name"]
        fields = split(line["raw_line"])
        line_counts[file_name] += 1
        if not line["raw_line"]:
            continue
        if file_name not in headers:
            headers[file_name] = fields
            continue
        problem = None
        if fields is None:
            problem = "unclosed_quote"
        elif len(fields) != len(headers[file_name]):
            problem = (
                "surplus_fields"
                if len(fields) > len(headers[file_name])
                else "short_record"
            )
        named_fields = zip(map(clean, headers[file_name]), fields or [])
        text = {
            k: v for k, v in named_fields if v not in ("", "NA", "N/A", "NULL", "NaN")
        }
        records.append(
            RawRecord(
                file_name,
                line["line_id"],
                line_counts[file_name],
                line["raw_line"],
                problem,
                text,
            )
        )
    return headers, line_counts, records


def read_accepted_records(data_dir):
    return [record for record in read_files(data_dir)[2] if record.accepted]


def read_staged_records(data_dir):
    return list(
        {r.value("order_item_id"): r for r in read_accepted_records(data_dir)}.values()
    )


@parametrize_jobs("staging_load")
def test_staging_load_stores_expected_columns_and_quarantines_rejected_records(
    outcome, data_dir
):
    result_df = outcome.result
    headers, _, records = read_files(data_dir)
    stored_df = outcome.warehouse.read(STAGED_ORDERS).drop(
        "_source_file", "_source_line"
    )

    header_columns = {clean(name) for header in headers.values() for name in header}
    assert set(stored_df.columns) == (header_columns | set(ORDER_COLUMNS)) - set(
        UNSTAGED_COLUMNS
    )
    assert all(
        dtype == ORDER_COLUMNS.get(name, "string") for name, dtype in stored_df.dtypes
    )
    for df in (result_df, stored_df):
        assert_same_rows(
            df, [map(r.value, df.columns) for r in read_staged_records(data_dir)]
        )
    assert_same_rows(
        outcome.warehouse.read(REJECTED_RECORDS),
        [
            (r.file_name, r.line_id, r.problem, r.raw_line)
            for r in records
            if not r.accepted
        ],
    )


@parametrize_jobs("stream_staging_load")
def test_streaming_staging_load_matches_batch_load(outcome, data_dir):
    result_df = outcome.result
    expected = [
        [
            record.file_name if name == "file_name" else record.value(name)
            for name in result_df.columns
        ]
        for record in read_staged_records(data_dir)
    ]
    assert_same_rows(result_df, expected)


@parametrize_jobs("warehouse_rebuild")
def test_rebuild_loads_star_schema_from_staged_records(outcome, data_dir):
    lines = [
        {name: record.value(name) for name in ORDER_COLUMNS}
        | {"source_row": record.line_id}
        for record in read_staged_records(data_dir)
    ]
    extract = pa.Table.from_pylist(
        lines, pq.read_schema(table_path(data_dir, "order_extract"))
    )
    result_df = outcome.result
    assert_matches_definition(
        result_df, "table_summary", data_dir, order_extract=extract
    )


@parametrize_jobs("warehouse_report_export")
def test_exported_reports_match_sql_definitions_on_stored_star_schema(
    outcome, data_dir
):
    tables = (FACT_ORDERS, *(dimension.table for dimension in DIMENSIONS))
    star_tables = {
        export_name(table): outcome.warehouse.read(table).toArrow() for table in tables
    }
    expected = []
    for name in MART_REPORTS:
        rows, columns = run_sql(data_dir, load_definition(name), **star_tables)
        report_rows = [dict(zip(dict(columns), row), report=name) for row in rows]
        expected += [map(row.get, outcome.result.columns) for row in report_rows]
    assert_same_rows(outcome.result, expected)


@parametrize_jobs("check_load_metrics")
def test_load_metrics(outcome, data_dir):
    _, line_counts, records = read_files(data_dir)
    accepted = read_accepted_records(data_dir)
    staged = read_staged_records(data_dir)
    null_counts = [
        sum(r.value(column) is None for r in accepted)
        for column in (ORDER_TIME, SHIPPING_TIME)
    ]
    rows_in, rows_out = len(accepted), len(staged)
    expected = (
        len(line_counts),
        len(records) - rows_in,
        rows_in,
        *null_counts,
        rows_out,
        rows_in - rows_out,
    )
    assert_same_rows(outcome.result, [expected])


@parametrize_jobs("check_extract_records")
def test_malformed_records_are_reported_and_stored_unchanged(outcome, data_dir):
    expected = []
    for record in read_files(data_dir)[2]:
        problems = [(record.problem, None)] if record.problem else []
        for column, problem in (
            (ORDER_TIME, "bad_order_date"),
            (SHIPPING_TIME, "bad_shipping_date"),
        ):
            if (
                record.accepted
                and column in record.text
                and record.value(column) is None
            ):
                problems.append((problem, record.text[column]))
        expected += [
            (record.file_name, record.line_no, *p, record.raw_line) for p in problems
        ]
    result_df = outcome.result
    assert_same_rows(result_df, [row[:-1] for row in expected])
    assert_same_rows(outcome.warehouse.read(MALFORMED_RECORDS), expected)


@parametrize_jobs("infer_extract_schema")
def test_inferred_schema(outcome, data_dir):
    file_counts = Counter(
        clean(name) for header in read_files(data_dir)[0].values() for name in header
    )
    expected = []
    for column, file_count in file_counts.items():
        values = [
            r.text[column] for r in read_accepted_records(data_dir) if column in r.text
        ]
        numeric_values = [
            value for value in values if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value)
        ]
        all_integers = values and all(
            re.fullmatch(r"-?[0-9]{1,18}", value) for value in values
        )
        dtype = (
            "string"
            if numeric_values != values
            else "bigint" if all_integers else "double"
        )
        is_staged = column not in UNSTAGED_COLUMNS
        expected.append(
            (column, file_count, len(values), len(numeric_values), dtype, is_staged)
        )
    assert_same_rows(outcome.result, expected)


@parametrize_jobs("ingest_csv")
def test_per_file_ingestion_metrics(outcome, data_dir):
    headers, line_counts, records = read_files(data_dir)
    expected = []
    for file_name, num_lines in line_counts.items():
        file_records = [record for record in records if record.file_name == file_name]
        num_accepted = sum(record.accepted for record in file_records)
        num_padded = sum(record.problem == "short_record" for record in file_records)
        num_columns = len(headers.get(file_name, []))
        expected.append(
            (
                file_name,
                num_columns,
                num_lines,
                num_accepted,
                num_padded,
                len(file_records) - num_accepted,
            )
        )
    assert_same_rows(outcome.result, expected)


@parametrize_jobs("normalize_columns")
def test_column_name_normalization(outcome, data_dir):
    files_by_column = defaultdict(list)
    for file_name, header in read_files(data_dir)[0].items():
        for name in header:
            files_by_column[name].append(file_name)
    expected = [
        (
            name,
            clean(name),
            clean(name) not in UNSTAGED_COLUMNS,
            len(file_names),
            min(file_names),
        )
        for name, file_names in files_by_column.items()
    ]
    assert_same_rows(outcome.result, expected)


@parametrize_jobs("parse_timestamps")
def test_timestamp_parsing_summary(outcome, data_dir):
    groups = defaultdict(list)
    for record in read_accepted_records(data_dir):
        for column in (ORDER_TIME, SHIPPING_TIME):
            groups[record.file_name, column].append(record)
    expected = []
    for (file_name, column), records in groups.items():
        timestamps = [
            record.value(column) for record in records if record.value(column)
        ]
        num_missing = sum(column not in record.text for record in records)
        time_range = min(timestamps, default=None), max(timestamps, default=None)
        expected.append(
            (
                file_name,
                column,
                len(timestamps),
                num_missing,
                len(records) - len(timestamps) - num_missing,
                *time_range,
            )
        )
    assert_same_rows(outcome.result, expected)


TIME_PATTERNS = {
    "month_first": (r".*:\d\d", ["%m/%d/%Y %H:%M"]),
    "day_first": (r".*:\d\d", ["%d/%m/%Y %H:%M"]),
    "iso": (r"\d{4}([-T :]\d\d)+", ["%Y-%m-%d", "%Y-%m-%d %H:%M", "%Y-%m-%d %H:%M:%S"]),
}


def parse_timestamp(text, date_format):
    regex, patterns = TIME_PATTERNS[date_format]
    for pattern in patterns if re.fullmatch(regex, text) else []:
        with suppress(ValueError):
            return datetime.strptime(
                text.replace("T", " ") if "-" in text else text, pattern
            )


@parametrize_jobs("infer_date_formats")
def test_inferred_date_formats(outcome, data_dir):
    expected = []
    for file_name, column in product(
        read_files(data_dir)[1], (ORDER_TIME, SHIPPING_TIME)
    ):
        raw_values = [
            r.text.get(column)
            for r in read_accepted_records(data_dir)
            if r.file_name == file_name
        ]
        raw_values = list(filter(None, raw_values))
        inferred_format = next(
            (
                f
                for text in raw_values
                for f in TIME_PATTERNS
                if parse_timestamp(text, f)
            ),
            None,
        )
        for date_format in TIME_PATTERNS:
            timestamps = list(
                filter(
                    None, (parse_timestamp(text, date_format) for text in raw_values)
                )
            )
            counts = len(timestamps), len(raw_values) - len(timestamps)
            time_range = min(timestamps, default=None), max(timestamps, default=None)
            expected.append(
                (
                    file_name,
                    column,
                    date_format,
                    *counts,
                    *time_range,
                    date_format == inferred_format,
                )
            )
    assert_same_rows(outcome.result, expected)
