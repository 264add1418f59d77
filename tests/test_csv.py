"""Tests for CSV reading and writing. The malformed lines and edge-case names are synthetic."""

import gzip
import os
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from bankgauge.plans import deliveries, loading, reporting
from bankgauge.sources import csv_lines, flat_files
from bankgauge.sources.csv_files import (
    COMPRESSION_SETTING,
    read_csv,
    write_csv,
    write_csv_by_key,
)
from bankgauge.sources.inputs import InputError, read_input
from bankgauge.sources.schemas import INPUT_SCHEMAS, RAW_FEEDS
from tests.compare import assert_same_rows, run_specification, values
from tests.samples import (
    append_input_files,
    day,
    make_csv_lines,
    make_input_df,
    parse_utc_timestamp,
    make_loan,
    quote,
    statement,
)

EDGE_CASE_STRINGS = [
    " padded ",
    "\ttabbed\t",
    " ",
    'comma, and "quotes"',
    '"',
    '""',
    "back\\slash\\",
    "line\nbreak",
    "carriage\rreturn",
    "both\r\nkinds\r",
    "#comment",
    "null",
    "NaN",
    "銀行 𝔈 \N{NO-BREAK SPACE}",
    "nul\x00byte",
    "long " * 10_000,
]
LOAN_HEADER = "Bank,Loan_Type,Amount,Interest_Rate,Issue_Date,Tenor_Years,Status,Region"


def make_loan_line(
    bank="A", amount="1", issued="2025-01-31", tenor="5", region="UK"
) -> str:
    return f"{bank},Mortgage,{amount},5.5,{issued},{tenor},Current,{region}"


def parse_loans(line_texts) -> list:
    lines = make_input_df("csv_lines", make_csv_lines("loans", line_texts))
    return csv_lines.parse_feed(lines, csv_lines.LOANS).orderBy("line_no").collect()


def test_round_trip_preserves_strings_and_timestamps(spark, tmp_path, settings):
    settings({"spark.sql.session.timeZone": "America/New_York"})
    dst_overlap_ts = parse_utc_timestamp("2024-11-03T06:30:00.000001")
    rows = [
        quote(bank=text, ticker=text, received_at=dst_overlap_ts)
        for text in EDGE_CASE_STRINGS
    ]
    prices = make_input_df("raw_prices", rows).select(
        "bank", "received_at", "trade_date", "ticker"
    )
    write_csv(prices, str(tmp_path / "copy"))
    assert_same_rows(read_csv(spark, str(tmp_path / "copy"), prices.schema), prices)


def test_write_by_key_partitions_by_ticker_and_overwrites_on_rerun(spark, tmp_path):
    output_dir = tmp_path / "by_ticker"
    write_csv_by_key(
        make_input_df("raw_prices", [quote(ticker="OLD")]), str(output_dir), "ticker"
    )
    tickers = ["A.B", "A/B", "A-B", "a.b", "..", None, *EDGE_CASE_STRINGS]
    prices = make_input_df("raw_prices", [quote(ticker=ticker) for ticker in tickers])
    write_csv_by_key(prices, str(output_dir), "ticker")
    assert len({path.name.lower() for path in output_dir.glob("by_ticker=*")}) == len(
        tickers
    )
    assert_same_rows(read_csv(spark, str(output_dir), prices.schema), prices)
    assert (
        read_csv(spark, str(output_dir / "by_ticker=A.B"), prices.schema).count() == 1
    )


def test_malformed_lines_get_rejection_reason():
    expected_reasons = {
        make_loan_line(bank='"open'): "broken_quotes",
        make_loan_line(region='"UK""'): "broken_quotes",
        make_loan_line(bank='"closed" early'): "broken_quotes",
        '"' + 'x""' * 100_000: "broken_quotes",
        make_loan_line() + ",": "wrong_field_count",
        " ": "wrong_field_count",
        make_loan_line(amount='"1,204.50"'): "unreadable_amount",
        make_loan_line(amount="1.5d"): "unreadable_amount",
        make_loan_line(amount="Infinity"): "unreadable_amount",
        make_loan_line(amount="1e999"): "unreadable_amount",
        make_loan_line(amount="1\n"): "unreadable_amount",
        make_loan_line(issued="2025-02-29"): "unreadable_issue_date",
        make_loan_line(issued="2025-1-31"): "unreadable_issue_date",
        make_loan_line(tenor="5.0"): "unreadable_tenor_years",
        make_loan_line(tenor="NaN"): "unreadable_tenor_years",
        make_loan_line(tenor="3000000000"): "unreadable_tenor_years",
    }
    assert [row.reason for row in parse_loans(expected_reasons)] == list(
        expected_reasons.values()
    )


def test_valid_lines_preserve_string_values():
    line_texts = [
        LOAN_HEADER,
        make_loan_line(bank='"A, ""B"""', amount="-1.5E3"),
        None,
        make_loan_line(bank=' 5" Bank ', amount='"NaN"', region='""'),
        "",
        make_loan_line(bank="NaN", amount="", issued="0001-01-01", region=""),
    ]
    assert [
        (row.bank, row.amount, row.loan_region, row.reason)
        for row in parse_loans(line_texts)
    ] == [
        ('A, "B"', -1500.0, "UK", None),
        (' 5" Bank ', None, None, None),
        ("NaN", None, None, None),
    ]


def test_ingest_overwrites_accepted_and_quarantine_tables(warehouse):
    line_texts = [
        LOAN_HEADER,
        make_loan_line(issued="1500-01-01"),
        make_loan_line(amount="7.5%"),
    ]
    deliveries.ingest(
        make_input_df("csv_lines", make_csv_lines("loans", line_texts)),
        csv_lines.LOANS,
        warehouse,
    )
    assert values(warehouse.database.read("accepted_loans"), "issue_date") == [
        day("1500-01-01")
    ]
    quarantine = warehouse.database.read("quarantined_loans")
    assert values(quarantine, "file_name", "line_no", "line_text", "reason") == [
        ("a.csv", 3, line_texts[2], "unreadable_amount")
    ]

    deliveries.ingest(
        make_input_df("csv_lines", make_csv_lines("loans", line_texts[:2])),
        csv_lines.LOANS,
        warehouse,
    )
    assert warehouse.database.read("accepted_loans").count() == 1
    assert warehouse.database.read("quarantined_loans").isEmpty()


def test_load_reads_full_feeds_and_header_mismatch_leaves_tables_unchanged(
    spark, messy_dir, tmp_path, warehouse
):
    for feed in RAW_FEEDS:
        write_csv(read_input(spark, messy_dir, feed), str(tmp_path / feed))
    audit = loading.load_csv_feeds(spark, str(tmp_path), warehouse.root)
    assert values(audit, "object_kind") == ["table", "table", "table", "view"]

    renamed_df = read_input(spark, messy_dir, "raw_loans").withColumnRenamed(
        "amount", "principal"
    )
    write_csv(renamed_df, str(tmp_path / "raw_loans" / "second_sender"))
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        loading.load_csv_feeds(spark, str(tmp_path), warehouse.root)

    for table, query_name in [
        ("stock_prices", "clean_prices"),
        ("quarterly_financials", "clean_financials"),
        ("loan_portfolio", "clean_loans"),
    ]:
        stored_df = warehouse.table(table)
        assert_same_rows(stored_df, run_specification(messy_dir, query_name))
        assert_same_rows(
            read_csv(spark, warehouse.path("csv", table), stored_df.schema), stored_df
        )


def test_load_reads_gzipped_feeds_and_compresses_output(spark, tmp_path, warehouse):
    bank = ' Ölbank, "Süd"\n'
    for feed, row in zip(
        RAW_FEEDS, (quote(bank=bank), statement(bank=bank), make_loan(bank=bank))
    ):
        write_csv(make_input_df(feed, [row]), str(tmp_path / feed), compressed=True)
    loading.load_csv_feeds(spark, str(tmp_path), warehouse.root)

    for table in ("stock_prices", "quarterly_financials", "loan_portfolio"):
        stored_df, csv_dir = warehouse.table(table), tmp_path / "output" / "csv" / table
        headers = {
            gzip.decompress(path.read_bytes()).decode().splitlines()[0]
            for path in csv_dir.glob("part-*")
        }
        assert headers == {",".join(stored_df.columns)}
        assert values(read_csv(spark, str(csv_dir), stored_df.schema), "bank") == [bank]
    codecs = {
        path.suffixes[-2] for path in (tmp_path / "output").rglob("part-*.parquet")
    }
    assert codecs == {".zstd"}


def test_csv_copy_compression_can_be_disabled(spark, tmp_path, warehouse):
    spark.conf.set(COMPRESSION_SETTING, "none")
    try:
        warehouse.replace("numbers", spark.range(2, numPartitions=1), csv_copy=True)
    finally:
        spark.conf.unset(COMPRESSION_SETTING)
    (csv_path,) = (tmp_path / "output" / "csv" / "numbers").glob("part-*.csv")
    assert csv_path.read_text() == "id\n0\n1\n"


def test_read_export_maps_columns_by_header_and_treats_later_records_as_newer(
    spark, tmp_path
):
    header = "Bank,Date,Ticker,Open,High,Low,Close,Volume,Daily_Return,MA_50\r\n"
    for name, closes, mtime in [("b.csv", [1, 2], 1_000), ("a.csv", [3], 2_000)]:
        records = "".join(
            f"A,2024-01-02,T,1,1,1,{close},9,0.1,\r\n" for close in closes
        )
        (tmp_path / name).write_bytes((header + records).encode())
        os.utime(tmp_path / name, (mtime, mtime))
    prices = flat_files.read_export(spark, str(tmp_path), "raw_prices")
    assert prices.schema.simpleString() == INPUT_SCHEMAS["raw_prices"].simpleString()
    rows_by_arrival = prices.orderBy("received_at", "quote_id").collect()
    assert [row.close_price for row in rows_by_arrival] == [1, 2, 3]
    with pytest.raises(InputError, match="Loan_Type, Amount"):
        flat_files.read_export(spark, str(tmp_path), "raw_loans")


def test_large_files_can_be_split_between_tasks(spark, tmp_path, settings, warehouse):
    header = "Bank,Date,Ticker,Open,High,Low,Close,Volume,Daily_Return\n"
    records = "".join(f"A,2024-01-02,T,1,1,1,{close},9,0.1\n" for close in range(2_000))
    (tmp_path / "export.csv").write_text(header + records)
    settings({"spark.sql.files.maxPartitionBytes": "8k"})
    prices = flat_files.read_export(
        spark, f"{tmp_path}/export.csv", "raw_prices", multi_line=False
    )
    assert [close for _, close in values(prices, "quote_id", "close_price")] == list(
        range(2_000)
    )

    write_csv(prices.coalesce(1), f"{tmp_path}/raw_prices")
    for feed in ("raw_financials", "raw_loans"):
        write_csv(make_input_df(feed, []), f"{tmp_path}/{feed}")
    loading.load_csv_feeds(spark, str(tmp_path), warehouse.root, multi_line=False)
    landing_df = spark.read.parquet(warehouse.path("landing", "raw_prices.parquet"))
    assert len(landing_df.inputFiles()) > 5
    assert_same_rows(landing_df, prices)


def test_ranked_exports_preserve_order_and_special_characters(
    spark, tmp_path, settings, warehouse
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    banks = ["", " Alder ", 'Birch, "the"\r\nBank', "Cedar\nCo", "alder", "Élan"]
    rows = [statement(bank=bank) for bank in banks] + [statement(bank="A", roe_pct=1.0)]
    data_dir = append_input_files(
        tmp_path,
        raw_financials=rows,
        raw_loans=[make_loan(bank=row["bank"]) for row in rows],
    )
    for _ in range(2):
        exports = reporting.ranked_exports(spark, data_dir, warehouse.root)
    assert values(exports, "export_name", "record_no", "bank") == [
        (name, record_no, bank or None)
        for name in sorted(reporting.PRIMARY_METRICS)
        for record_no, bank in enumerate([*banks, "A"], 1)
    ]


def test_delivered_lines_are_numbered_across_file_splits(
    spark, tmp_path: Path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    line_counts = {
        ("loans", "a +b.csv"): 1_500,
        ("loans", "c.csv"): 3,
        ("prices", "c.csv"): 2,
    }
    expected = [
        (feed, name, line_no, f"line {line_no}")
        for (feed, name), line_count in line_counts.items()
        for line_no in range(1, line_count + 1)
    ]
    for feed, name, _, text in expected:
        (tmp_path / feed).mkdir(exist_ok=True)
        with (tmp_path / feed / name).open("a") as file:
            print(text, file=file)
    lines = flat_files.read_delivered_lines(spark, str(tmp_path))
    assert values(lines, "feed", "file_name", "line_no", "line_text") == expected
    assert len(set(values(lines, "line_id"))) == len(expected)
