"""Generators for a small, edge-case-heavy dataset covering all input tables.

All data, including the corrupted text, is synthetic. Values are sampled from short lists so
that ties and exact threshold values occur frequently.
"""

import datetime as dt
import random

from bankgauge.functions.scales import LOAN_STATUSES
from tests import samples
from tests.samples import INFINITY, NAN

BANKS = (
    "Alder",
    "alder",
    " Alder ",
    'Birch "Harbour", Ltd.',
    "Cèdre 銀行",
    "Ｄamson",
    "𝔈lm",
    "Fir\nSecond Line",
    "#Gum\\",
    "NULL",
    "Hazel " * 50,
)
TICKERS = (
    "ALD",
    "ald",
    "007",
    "B/P",
    "C.B",
    "銀",
    " D ",
    "%41",
    "__HIVE_DEFAULT_PARTITION__",
    None,
)
STATUSES = (*LOAN_STATUSES, "Current", "Current", "written off", "Closed")
NON_NULL_COLUMNS = ("quote_id", "filing_id", "update_id", "plan_id", "received_at")

VALID_LINES = {
    "prices": '2025-01-02,"Birch ""Harbour"", Ltd.",B/P,1.5,2,1e0,+1.25,100,-3.2e-05',
    "financials": "2025-Q1,2025-03-31, Alder ,7.5,5,-.5,66.,2.5,9,15",
    "loans": 'Cèdre 銀行,5" Loan,10000,25,2024-02-29,3,90+ DPD,"UK"',
}
HEADERS = {
    "prices": "Date,Bank,x",
    "financials": "Quarter,Date,x",
    "loans": "Bank,Loan_Type,x",
}
MALFORMED_FIELDS = (
    "",
    '""',
    "NaN",
    "7.5%",
    '"1,204.50"',
    "2025-02-30",
    "31/01/2025",
    '"open',
    "a,b",
    " 1",
)


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    loans = _generate_loans(rng)
    return {
        "raw_prices": _add_duplicates(
            rng, _corrupt_values(rng, _generate_quotes(rng), 0.002)
        ),
        "raw_financials": _add_duplicates(
            rng, _corrupt_values(rng, _generate_statements(rng), 0.01)
        ),
        "raw_loans": _corrupt_values(rng, loans, 0.03, keep="loan_id"),
        "loan_status_updates": _add_duplicates(
            rng, _corrupt_values(rng, _generate_loan_updates(rng, loans), 0.03)
        ),
        "csv_lines": _lines(rng),
        "banks": _generate_bank_registry(rng),
        "plan_assumptions": _corrupt_values(rng, _generate_plans(rng), 0.04),
        "stress_shocks": _generate_shocks(),
    }


def _corrupt_values(
    rng: random.Random, rows: list[dict], fraction: float, keep: str = ""
) -> list[dict]:
    def maybe_corrupt(column: str, value):
        if column in (*NON_NULL_COLUMNS, keep) or rng.random() > fraction:
            return value
        return (
            rng.choice([None, NAN, INFINITY, -INFINITY])
            if isinstance(value, float)
            else None
        )

    return [
        {column: maybe_corrupt(column, value) for column, value in row.items()}
        for row in rows
    ]


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _generate_arrival_time(rng: random.Random, event_date: dt.date) -> dt.datetime:
    midnight = dt.datetime.combine(event_date, dt.time(), dt.UTC)
    delay = dt.timedelta(
        days=rng.choice([1, 1, 2, 40, 400]), microseconds=rng.choice([0, -1])
    )
    return midnight + delay


def _generate_quotes(rng: random.Random) -> list[dict]:
    rows = []
    for bank, num_days in zip(BANKS, (520, 1, 2, 330, 45, 300, 70, 90, 31, 60)):
        volatility = 0.0
        for offset in range(num_days):
            trade_date = dt.date(2024, 12, 31) - dt.timedelta(offset)
            if rng.random() < 0.03:
                volatility = rng.choice([0.0, 0.01, 0.03, 0.04])
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2]) if offset else 1):
                overrides = {
                    "ticker": rng.choice(TICKERS),
                    "close_price": rng.choice(
                        [0.0, -1.0, *[9.99, 10.0, 10.25, 10.5] * 9]
                    ),
                    "volume": rng.choice([0, 100, 3_100_000_000]),
                    "daily_return": rng.choice([-volatility, 0.0, volatility]),
                    "received_at": _generate_arrival_time(rng, trade_date),
                }
                rows.append(samples.quote(trade_date, bank=bank, **overrides))
    extreme_returns = [0.1, -1.5, 0.2, 0.1, -2.0, 0.1, -1.0, 0.3]
    return rows + samples.make_quotes(
        "daily_return", extreme_returns, "2023-12-27", bank=BANKS[-1]
    )


def _generate_statements(rng: random.Random) -> list[dict]:
    rows = []
    for bank, num_quarters in zip(
        BANKS[:9] + ("Ivy", "Juniper"), (24, 1, 2, 3, 4, 9, 14, 22, 26, 12, 8)
    ):
        first_quarter = rng.choice(
            samples.quarter_range("2019-Q1", max(25 - num_quarters, 1))[-3:]
        )
        for period in samples.quarter_range(first_quarter, num_quarters):
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 3])):
                row = samples.statement(
                    period,
                    bank=bank,
                    quarter_label=rng.choice([period, "interim"]),
                    revenue_bn=rng.choice(
                        [-1.0, 0.0, *[8.0, 10.0, 10.005, 12.345] * 6]
                    ),
                    net_income_bn=rng.choice([-1.0, -0.001, 0.0, 0.8, 1.5, 2.5, 2.61]),
                    cost_to_income=rng.choice([55.125, 60.0, 101.5]),
                    npa_ratio_pct=rng.choice(
                        [-0.3, 1.95, 2.0, 2.05, 2.5, 3.999, 4.0, 16.0]
                    ),
                    roe_pct=rng.choice([-0.04, 6.0, 8.0, 9.0, 12.0, 12.25]),
                    capital_ratio_pct=rng.choice(
                        [7.0, 10.0, 10.46, 10.5, 12.0, 14.5, 15.0, 26.0]
                    ),
                )
                row["received_at"] = _generate_arrival_time(rng, row["report_date"])
                row["report_date"] -= dt.timedelta(rng.choice([0, 0, 3]))
                rows.append(row)
    return rows


def _generate_loans(rng: random.Random) -> list[dict]:
    lenders = [BANKS[0]] * 8 + list(BANKS[2:])
    rows = [
        samples.make_loan(
            bank=rng.choice(lenders),
            loan_type=rng.choice(
                ["Mortgage", "Business Loan", "mortgage", 'A "note",\n' * 200]
            ),
            amount=rng.choice(
                [-5.0, 0.0, 0.01, 5e3, 1e4, 10_000.01, 5e4, 2e5, 5e5, 612_345.67]
            ),
            interest_rate=rng.choice([0.99, 1.0, 4.125, 7.25, 12.5, 25.0, 25.01]),
            issue_date=samples.day(
                rng.choice(
                    [
                        "1970-01-01",
                        "2023-06-15",
                        "2023-12-31",
                        "2024-01-01",
                        "2099-12-31",
                    ]
                )
            ),
            tenor_years=rng.choice([-1, 0, 1, 5, 30, 360]),
            loan_status=rng.choice(STATUSES),
            loan_region=rng.choice(["UK", "Europe", "Asia", "uk"]),
        )
        for _ in range(500)
    ]
    return [*rows, samples.make_loan(bank=BANKS[1], amount=2_500_000_000.5)]


def _generate_loan_updates(rng: random.Random, loans: list[dict]) -> list[dict]:
    loan_ids = (
        [row["loan_id"] for row in loans[:150]] + [loans[0]["loan_id"]] * 50 + [7] * 5
    )
    dates = [
        "2024-06-01",
        "2024-12-31",
        "2025-01-01",
        "2025-01-31",
        "2025-02-01",
        "2025-06-29",
    ]
    dates += ["2025-06-30", "2025-11-15", "2025-12-31", "2026-01-01"]
    return [
        samples.notice(
            rng.choice(loan_ids),
            effective_date,
            rng.choice(STATUSES),
            received_at=_generate_arrival_time(rng, samples.day(effective_date)),
        )
        for effective_date in rng.choices(dates, k=600)
    ]


def _lines(rng: random.Random) -> list[dict]:
    rows = samples.make_csv_lines("deposits", ["Date,Bank,x", "", None, "1,2"])
    for feed, valid_line in VALID_LINES.items():
        for file_name in ("a.csv", "A.csv"):
            lines = [
                HEADERS[feed],
                valid_line,
                valid_line,
                "",
                None,
                " ",
                HEADERS[feed],
                '"x""' * 4_000,
            ]
            for _ in range(60):
                fields = valid_line.split(",")
                fields[rng.randrange(len(fields))] = rng.choice(MALFORMED_FIELDS)
                lines.append(",".join(fields))
            rows += samples.make_csv_lines(feed, lines, file_name)
    actuals = [
        f"2025-Q1,2025-03-31,{bank},{revenue},5,1,60,{npa},9,15"
        for bank in ("Alder", "Ivy", "Juniper")
        for revenue, npa in rng.sample([(10, 2.5), (-1, 16), (9.5, ""), (12, 0)], 3)
    ]
    return rows + samples.make_csv_lines("financials", actuals, "sound.csv")


def _generate_bank_registry(rng: random.Random) -> list[dict]:
    listings = [
        ("2023-07-01", None),
        ("2024-12-28", "2024-12-29"),
        ("2024-12-31", "2024-12-30"),
        ("2024-03-04", "2024-11-30"),
        ("2024-12-31", "2024-01-01"),
        ("2019-01-01", "2019-01-20"),
        ("2024-10-06", "2024-12-25"),
        (None, "2024-12-31"),
    ]
    registry = [
        {
            "bank": bank,
            "start_price": rng.choice([100.0, 8.5, 8.5, 0.0, None, NAN]),
            "listed_from": listed_from and samples.day(listed_from),
            "listed_to": listed_to and samples.day(listed_to),
        }
        for bank, (listed_from, listed_to) in zip(BANKS, listings)
    ]
    return [*registry, {"bank": BANKS[-1], "start_price": 50.0}, {"bank": "Larch"}]


def _generate_plans(rng: random.Random) -> list[dict]:
    return [
        samples.make_plan(
            bank=rng.choice(BANKS),
            base_revenue_bn=rng.choice([0.0, 0.05, 10.0, 12.345]),
            growth_rate=rng.choice([-1.2, -1.0, -0.5, 0.0, 0.07]),
            cost_ratio=rng.choice([0.5, 0.65, 1.08]),
            npa_base=rng.choice([0.002, 0.023455]),
        )
        for _ in range(40)
    ]


def _generate_shocks() -> list[dict]:
    return [
        samples.make_shock("slump", "daily_return", "2024-02-05", "2024-08-30", -0.002),
        samples.make_shock("slump", "daily_return", "2024-08-31", "2024-12-02", 0.001),
        samples.make_shock("slump", "net_income_bn", "2023-12-31", "2024-09-30", 0.5),
        samples.make_shock("slump", "npa_ratio_pct", "2024-06-30", "9999-12-31", 2.0),
        samples.make_shock("Slump", "daily_return", "2023-12-29", "2023-12-29", -1.25),
        samples.make_shock("relief", "npa_ratio_pct", "2019-01-01", "2025-12-31", -0.5),
        samples.make_shock("nested", "net_income_bn", "2022-01-01", "2024-12-31", 0.9),
        samples.make_shock("nested", "net_income_bn", "2022-04-01", "2022-06-30", 0.9),
        samples.make_shock("nested", "net_income_bn", "2024-12-31", "2025-06-30", 0.9),
        samples.make_shock("nested", "npa_ratio_pct", "2022-01-01", "2024-12-31", 1.1),
        samples.make_shock("broken", "daily_return", "2024-01-01", "2024-12-31", 0.01),
        samples.make_shock("broken", "daily_return", "2024-06-30", "2024-06-01", 0.01),
        samples.make_shock(
            "broken", "daily_return", "2024-03-01", "2024-03-31", INFINITY
        ),
        samples.make_shock("broken", "deposits_bn", "2024-06-30", "2024-06-01", 0.5),
        samples.make_shock(None, "npa_ratio_pct", "2020-01-01", "2020-12-31", 1.5),
    ]
