import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate

import pytest

from bankgauge.functions.scales import NPA_STATUSES, OVERDUE_STATUSES
from bankgauge.operators import (
    concentration,
    credit,
    dashboards,
    delinquency,
    provisions,
    summaries,
    yields,
)
from bankgauge.plans import lending
from tests.compare import run_specification, values
from tests.samples import day, make_input_df, make_loan, build_clean_loans, notice


def make_loan_portfolio(bank: str, npa_count: int, loan_count: int = 800) -> list[dict]:
    statuses = ["90+ DPD"] * npa_count + ["Current"] * (loan_count - npa_count)
    return [make_loan(bank=bank, loan_status=status) for status in statuses]


def test_kpis_round_half_to_even_and_control_totals_away_from_zero():
    loans = build_clean_loans(
        row
        for bank, npa_count in zip("ABCDE", (14, 21, 7, 15, 25))
        for row in make_loan_portfolio(bank, npa_count)
    )
    assert values(credit.loan_kpis(loans), "npa_rate_pct", "portfolio_health") == [
        (0.88, "Healthy"),
        (1.75, "Watch"),
        (1.88, "Watch"),
        (2.62, "Watch"),
        (3.12, "Stressed"),
    ]
    assert values(summaries.loan_summary(loans), "npa_pct") == [
        0.88,
        1.75,
        1.88,
        2.63,
        3.13,
    ]


def test_loans_for_half_matches_exact_arithmetic(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(11)
    cents_by_bank = {
        "one loan": [5],
        "equal pair": [10, 10],
        "exactly half": [30, 20, 10],
        "a cent short": [100_000_000_000, 99_999_999_999, 2],
        "all equal": [1_000_010] * 1_000,
        "one size class": [rng.randrange(820_000, 1_630_000) for _ in range(5_000)],
        "long tail": [int(rng.lognormvariate(12, 3)) + 1 for _ in range(5_000)],
        **{f"small {i}": rng.choices([10, 20, 30, 70], k=6) for i in range(200)},
    }
    loans = build_clean_loans(
        make_loan(bank=bank, amount=cents / 100)
        for bank in cents_by_bank
        for cents in cents_by_bank[bank]
    )

    def count_loans_for_half(amounts: list[int]) -> int:
        half = Fraction(sum(amounts), 2)
        return 1 + sum(
            total < half for total in accumulate(sorted(amounts, reverse=True))
        )

    actual = dict(values(concentration.loans_for_half(loans), "bank", "loans_for_half"))
    assert actual == {
        bank: count_loans_for_half(amounts) for bank, amounts in cents_by_bank.items()
    }


def test_drill_down_supports_custom_levels_and_filters():
    loans = build_clean_loans(
        [
            make_loan(amount=1e6),
            make_loan(amount=3e6, loan_region=None),
            make_loan(amount=5e6, bank="Birch"),
        ]
    )
    nodes = dashboards.drill_down(
        loans, ["issue_year", "loan_region"], {"bank": ["Alder"]}
    )
    assert values(
        nodes, "drill_depth", "loan_region", "exposure_mn", "parent_share_pct"
    ) == [
        (0, None, 4.0, None),
        (1, None, 4.0, 100.0),
        (2, None, 3.0, 75.0),
        (2, "UK", 1.0, 25.0),
    ]


def test_portfolio_yield_matches_bisection():
    rng = random.Random(7)
    terms_by_bank = {
        "one loan": [(1e5, 7.25, 10)],
        "far from the start": [(0.01, 1.0, 1), (1e9, 25.0, 30)],
        "short and dear, long and cheap": [(1e6, 25.0, 1), (1e4, 1.0, 30)],
        "mixed": [
            (rng.uniform(1, 1e6), rng.uniform(1, 25), rng.randint(1, 30))
            for _ in range(300)
        ],
    }
    rows = [
        make_loan(bank=bank, amount=amount, interest_rate=rate, tenor_years=years)
        for bank, loans in terms_by_bank.items()
        for amount, rate, years in loans
    ]
    rows += [make_loan(bank="mixed", tenor_years=years) for years in (0, 31, None)] + [
        make_loan(bank=None)
    ]

    def annuity_factor(rate: float, years: int) -> float:
        return (1 - (1 + rate / 1200) ** (-12 * years)) / (rate / 1200)

    def solve_by_bisection(loans: list[tuple]) -> tuple:
        payments = [
            (amount / annuity_factor(rate, years), years)
            for amount, rate, years in loans
        ]
        principal = math.fsum(amount for amount, _, _ in loans)
        low = 1.0
        high = 25.0
        for _ in range(60):
            mid = (low + high) / 2
            present_value = math.fsum(
                payment * annuity_factor(mid, years) for payment, years in payments
            )
            low, high = (mid, high) if present_value > principal else (low, mid)
        return len(loans), math.fsum(payment for payment, _ in payments), low

    actual = {
        row.bank: tuple(row)[1:]
        for row in yields.portfolio_yield(build_clean_loans(rows)).collect()
    }
    assert actual == {
        bank: pytest.approx(solve_by_bisection(loans), rel=1e-10)
        for bank, loans in terms_by_bank.items()
    }


def test_transitions_use_only_month_end_status():
    loan = make_loan()
    status_updates = [
        notice(loan["loan_id"], "2025-03-05", "60-day DPD"),
        notice(loan["loan_id"], "2025-03-31", "30-day DPD"),
        notice(loan["loan_id"], "2025-05-01", "Closed"),
        notice(loan["loan_id"], "2026-01-01", "Written Off"),
    ]
    transitions = delinquency.compute_status_transitions(
        build_clean_loans([loan]), make_input_df("loan_status_updates", status_updates)
    )
    assert values(
        delinquency.compute_roll_rates(transitions),
        "from_status",
        "to_status",
        "move_count",
    ) == [
        ("30-day DPD", "30-day DPD", 9),
        ("Current", "30-day DPD", 1),
        ("Current", "Current", 2),
    ]


def test_status_first_seen_in_last_month_is_absorbing():
    loan = make_loan()
    status_updates = make_input_df(
        "loan_status_updates", [notice(loan["loan_id"], "2025-12-31", "90+ DPD")]
    )
    projection = delinquency.project_statuses(
        delinquency.compute_status_transitions(
            build_clean_loans([loan]), status_updates
        )
    )
    actual = values(projection, "expected_current", "expected_npa", "npa_rate_pct")
    assert actual == [(0, 1, 100)] * 12


def test_delinquency_projection_matches_month_by_month_loop(spark, messy_dir):
    roll_rates = defaultdict(dict)
    counts_by_bank = defaultdict(Counter)
    for transition in run_specification(messy_dir, "status_roll_rates").to_pylist():
        roll_rates[transition["bank"], transition["from_status"]][
            transition["to_status"]
        ] = transition["roll_rate"]
    for snapshot in run_specification(messy_dir, "month_end_statuses").to_pylist():
        counts_by_bank[snapshot["bank"]][snapshot["status"]] += snapshot[
            "month_end"
        ] == day("2025-12-31")

    expected = {}
    for bank, counts in counts_by_bank.items():
        for month in range(1, 13):
            previous_counts, counts = counts, Counter()
            for status, count in previous_counts.items():
                for to_status, rate in roll_rates.get(
                    (bank, status), {status: 1.0}
                ).items():
                    counts[to_status] += count * rate
            overdue, npa = (
                sum(counts[name] for name in statuses)
                for statuses in (OVERDUE_STATUSES, NPA_STATUSES)
            )
            metrics = (counts["Current"], overdue, npa, 100 * npa / counts.total())
            expected[bank, month] = pytest.approx(metrics, rel=1e-10)

    projection = lending.delinquency_projection(spark, messy_dir).collect()
    assert {tuple(row)[:2]: tuple(row)[2:] for row in projection} == expected


def test_concentration_handles_extreme_amounts():
    portfolios = {
        "Huge": [1e200, 1e200],
        "Tiny": [1e-200],
        "Wide": [3e150, 1e150, 1e-300],
    }
    loans = build_clean_loans(
        make_loan(bank=bank, amount=amount)
        for bank in portfolios
        for amount in portfolios[bank]
    )
    actual = values(
        concentration.exposure_concentration(loans), "bank", "loan_hhi", "region_hhi"
    )
    assert actual == [
        ("Huge", 0.5, 1.0),
        ("Tiny", 1.0, 1.0),
        ("Wide", pytest.approx(0.625), 1.0),
    ]


def test_runoff_matches_monthly_amortisation_schedule():
    balance = 1e6
    payment = 1e6 * 0.01 / (1 - 1.01**-24)
    expected_by_year = {year: [0.0, 0.0, 0.0] for year in (2024, 2025, 2026)}
    for month in range(10, 34):
        interest = balance * 0.01
        balance -= payment - interest
        totals = expected_by_year[2024 + month // 12]
        totals[:] = (
            totals[0] + interest / 1e6,
            totals[1] + (payment - interest) / 1e6,
            balance / 1e6,
        )

    loans = [
        make_loan(
            amount=1e6, interest_rate=12.0, tenor_years=2, issue_date=day("2024-10-31")
        ),
        make_loan(tenor_years=1, issue_date=day("2023-12-31")),
        *[make_loan(issue_date=issue_date) for issue_date in (day("2025-01-01"), None)],
    ]
    actual = (
        yields.project_runoff(build_clean_loans(loans), 2024).orderBy("year").collect()
    )
    assert [row[1:] for row in actual] == [
        pytest.approx((year, 1, *expected_by_year[year]), abs=1e-12)
        for year in (2025, 2026)
    ]
    assert actual[-1].closing_balance_mn == 0


def test_provisions_use_roll_rates_pooled_by_loan_type():
    # Loans with a null loan_type have 24 transitions from "30-day DPD", one of them to default.
    overdue_fields = dict(
        loan_type=None, loan_status="30-day DPD", issue_date=day("2023-06-01")
    )
    defaulted = make_loan(bank="Birch", **overdue_fields)
    still_overdue = make_loan(tenor_years=5, **overdue_fields)
    newly_overdue = make_loan(tenor_years=None)
    performing = make_loan()
    status_updates = [
        notice(defaulted["loan_id"], "2025-12-31", "90+ DPD"),
        notice(newly_overdue["loan_id"], "2025-12-01", "60-day DPD"),
        notice(performing["loan_id"], "2026-01-01", "Written Off"),
    ]
    provisions_df = provisions.loan_provisions(
        build_clean_loans([defaulted, still_overdue, newly_overdue, performing]),
        make_input_df("loan_status_updates", status_updates),
    )
    actual = [row[1:] for row in values(provisions_df, "loan_id", "stage", "provision")]
    expected_lifetime_loss = pytest.approx(45_000 * (1 - (23 / 24) ** 30))
    assert actual == [(3, 45_000), (2, expected_lifetime_loss), (2, 0), (1, 0)]
