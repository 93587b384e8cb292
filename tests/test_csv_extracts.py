"""Tests for loading CSV extracts, using files written with Python's ``csv`` module."""

import csv
from datetime import datetime
from itertools import cycle

import pytest

from loanloom.sources.csv_extracts import load_raw_layer, read_extract
from loanloom.sources.schemas import LOCAL_TIME_SOURCES, SOURCE_SCHEMAS
from tests.sources import (
    CODE_LISTS,
    make_arrow_table,
    parse_timestamp,
    make_customer,
    make_edge_case_tables,
)
from tests.support import assert_tables_equal, get_parquet_mtimes, collect_sorted_rows

# Synthetic names covering the edge cases that commonly break CSV parsers.
EDGE_CASE_NAMES = [
    *(" a ", "a,b", 'say "hi"', '"', '""', "back\\", '\\"'),
    *("a\nb", "a\r\nb", "a\rb", "#1", "\t", "李 é", "x" * 9000),
]


def write_csv(path, columns, rows, is_local_time=True, line_end="\n"):
    def format_value(value):
        if isinstance(value, datetime):
            return str(value) if is_local_time else f"{value.isoformat()}Z"
        return "Inf" if value == float("inf") else "NaN" if value != value else value

    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerows(
            [
                columns,
                *(
                    [format_value(row.get(column)) for column in columns]
                    for row in rows
                ),
            ]
        )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_all_sources_round_trip_through_csv(spark, tmp_path, line_end):
    tables = make_edge_case_tables(seed=2) | {
        "code_lookup": CODE_LISTS,
        "insurance": [],
    }
    tables["customer_master"] += [
        make_customer("007", "2026-03-08 02:30:00.000001", name=name)
        for name in EDGE_CASE_NAMES
    ]
    for name, rows in tables.items():
        columns = make_arrow_table(name, []).schema.names
        write_csv(
            tmp_path / f"{name}.csv",
            columns,
            rows,
            name in LOCAL_TIME_SOURCES,
            line_end,
        )

    for _ in range(2):
        loaded = load_raw_layer(spark, str(tmp_path), str(tmp_path / "raw"))

    assert list(loaded) == list(SOURCE_SCHEMAS)
    for name, rows in tables.items():
        expected = [
            {column: value for column, value in row.items() if value != ""}
            for row in rows
        ]
        assert_tables_equal(loaded[name], make_arrow_table(name, expected))


def test_malformed_extract_leaves_previous_load_unchanged(spark, tmp_path):
    for name, line_end in zip(SOURCE_SCHEMAS, cycle(["\n", "\r\n"])):
        write_csv(
            tmp_path / f"{name}.csv",
            make_arrow_table(name, []).schema.names,
            [{"id": "1"}],
            line_end=line_end,
        )
    load_raw_layer(spark, str(tmp_path), str(tmp_path / "raw"))
    mtimes_before = {
        table: get_parquet_mtimes(table)
        for table in (tmp_path / "raw").glob("*.parquet")
    }

    write_csv(
        tmp_path / "fund.csv",
        make_arrow_table("fund", []).schema.names,
        [{"nominal": "plenty"}],
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        load_raw_layer(spark, str(tmp_path), str(tmp_path / "raw"))
    assert (
        len(mtimes_before) == len(SOURCE_SCHEMAS)
        and {table: get_parquet_mtimes(table) for table in mtimes_before}
        == mtimes_before
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_single_line_mode_splits_extract_into_multiple_partitions(
    spark, tmp_path, setting, line_end
):
    rows = [{"id": f"F{i}", "nominal": float(i)} for i in range(2000)]
    write_csv(
        tmp_path / "fund.csv",
        make_arrow_table("fund", []).schema.names,
        rows,
        line_end=line_end,
    )
    setting("spark.sql.files.maxPartitionBytes", 4096)
    extract = read_extract(spark, str(tmp_path), "fund", single_line=True)
    assert extract.rdd.getNumPartitions() > 5
    assert_tables_equal(extract, make_arrow_table("fund", rows))


def test_missing_posted_at_column_defaults_to_paid_at(spark, tmp_path):
    paid_at = parse_timestamp("2026-03-08 02:30")
    write_csv(
        tmp_path / "repayment.csv",
        make_arrow_table("repayment", []).schema.names[:-1],
        [{"paid_at": paid_at}],
        False,
    )
    payments = read_extract(spark, str(tmp_path), "repayment")
    assert_tables_equal(
        payments,
        make_arrow_table("repayment", [{"paid_at": paid_at, "posted_at": paid_at}]),
    )


@pytest.mark.parametrize(
    "misfit",
    [{"credit_score": "high"}, {"credit_score": "1.5"}, {"assessed_at": "2026-02-30"}],
)
def test_load_fails_on_type_mismatch(spark, tmp_path, misfit):
    write_csv(
        tmp_path / "credit_assessment.csv",
        make_arrow_table("credit_assessment", []).schema.names,
        [misfit],
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_extract(spark, str(tmp_path), "credit_assessment").collect()


def test_load_fails_on_reordered_columns(spark, tmp_path):
    write_csv(
        tmp_path / "credit_assessment.csv",
        ["customer_id", "id", "assessed_at", "credit_score", "grade"],
        [{}],
    )
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        read_extract(spark, str(tmp_path), "credit_assessment").collect()


def test_reads_customer_master_and_code_lookup_from_separate_files(spark, tmp_path):
    company_columns = [
        name
        for name in make_arrow_table("customer_master", []).schema.names
        if name != "entity_type"
    ]
    individual_columns = [
        name
        for name in company_columns
        if name not in ("founded", "pic_name", "nib_number")
    ]
    write_csv(tmp_path / "individual.csv", individual_columns, [{"id": "I"}])
    write_csv(
        tmp_path / "company.csv", company_columns, [{"id": "C", "founded": "2005"}]
    )
    (tmp_path / "movement_status.csv").write_text(
        "movement_id,description,created_at,updated_at\n1,Paid Out,,\n"
    )
    (tmp_path / "stages.csv").write_text(
        "description_raw,lifecycle_stage,lifecycle_order,is_terminal,is_active_book\npaid out,disbursed,6,false,true\n"
    )
    (tmp_path / "loan_type.csv").write_text(
        "loan_type_id,loan_type_name,loan_type_group\nT1,cash,household\n"
    )
    (tmp_path / "partner.csv").write_text("partner_id,partner_name,channel_type\n")

    customers = read_extract(spark, str(tmp_path), "customer_master")
    assert collect_sorted_rows(customers.select("id", "entity_type", "founded")) == [
        ("C", "company", "2005"),
        ("I", "individual", None),
    ]
    codes = read_extract(
        spark, str(tmp_path), "code_lookup", paths={"status_map": "stages.csv"}
    )
    assert collect_sorted_rows(
        codes.select("code_set", "code", "label", "category", "is_active_book")
    ) == [
        ("loan_type", "T1", "cash", "household", None),
        ("movement_status", "1", "Paid Out", None, None),
        ("status_map", "paid out", "disbursed", None, True),
    ]
