import math
import statistics

import pytest
from pyspark.sql.functions import lit

from bankgauge.operators import calendars, cleaning, indicators, market
from tests.compare import values
from tests.samples import (
    day,
    make_input_df,
    build_price_history,
    parse_utc_timestamp,
    build_clean_prices,
    quote,
    make_quotes,
    statement,
    weekdays,
)


def get_values_by_date(df, column: str) -> list:
    return [value for _, value in values(df, "trade_date", column)]


def test_volatility_requires_thirty_consecutive_returns():
    returns = [None] + [0.02, -0.03] * 15
    expected = statistics.stdev(returns[1:]) * math.sqrt(252)
    history = build_price_history(make_quotes("daily_return", returns))
    assert get_values_by_date(history, "volatility_30d") == [None] * 30 + [
        pytest.approx(expected)
    ]


def test_moving_average_is_null_until_window_is_full():
    history = build_price_history(make_quotes("close_price", range(1, 51)))
    assert get_values_by_date(history, "ma_50") == [None] * 49 + [25.5]


@pytest.mark.parametrize(
    "returns, sharpe, compounded",
    [
        ([0.01, -0.01, None, 0.02], 6.846, 1.99),
        ([0.1, -0.1], -0.009, -1.0),
        ([0.1] * 7, 0.0, 94.87),
        ([0.05], 0.0, 5.0),
        ([None], 0.0, 0.0),
    ],
)
def test_sharpe_ratio_and_compounded_return(returns, sharpe, compounded):
    performance = market.stock_performance(
        build_clean_prices(make_quotes("daily_return", returns))
    ).first()
    assert (performance.sharpe_ratio, performance.annual_return_pct) == (
        sharpe,
        compounded,
    )


def test_drawdown_peak_resets_each_year():
    rows = make_quotes("close_price", [100, 120, 90, 110], "2023-03-01")
    rows += make_quotes("close_price", [80, 85])
    performance = market.stock_performance(build_clean_prices(rows))
    assert values(performance, "year", "max_drawdown_pct") == [
        (2023, -25.0),
        (2024, 0.0),
    ]


def test_price_index_ignores_first_return():
    prices = build_clean_prices(make_quotes("daily_return", [0.5, 0.1, None, -0.1]))
    index = market.price_index(
        prices, make_input_df("banks", [{"bank": "Alder", "start_price": 100.0}])
    )
    assert get_values_by_date(index, "index_price") == pytest.approx(
        [100, 110, 110, 99]
    )


def test_drawdown_episode_ends_when_price_recovers_to_peak():
    days = weekdays("2024-01-02", 7)
    episodes = market.drawdown_episodes(
        build_clean_prices(make_quotes("close_price", [10, 10, 8, 9, 8, 10, 5]))
    )
    columns = (
        "peak_date",
        "trough_date",
        "depth_pct",
        "days_under_water",
        "recovery_date",
    )
    assert values(episodes, *columns) == [
        (days[1], days[2], pytest.approx(-20), 3, days[5]),
        (days[5], days[6], -50, 1, None),
    ]


def test_equal_moving_averages_are_not_a_crossover(spark):
    days = weekdays("2024-01-02", 7)
    rows = [
        ("Alder", trade_date, ma_50, 2.0)
        for trade_date, ma_50 in zip(days, [1.0, 2.0, 1.0, 2.0, None, 3.0, 1.0])
    ]
    history = spark.createDataFrame(
        rows, "bank string, trade_date date, ma_50 double, ma_200 double"
    )
    crossovers = values(indicators.find_crossovers(history), "trade_date", "direction")
    assert crossovers == [(days[5], "up"), (days[6], "down")]


def test_beta_for_varying_and_constant_returns():
    rows = make_quotes("daily_return", [0.02, -0.04, 0.06]) + make_quotes(
        "daily_return", [0.0] * 3, bank="B"
    )
    assert values(
        market.sector_beta(build_clean_prices(rows)), "bank", "beta", "correlation"
    ) == [
        ("Alder", pytest.approx(2), pytest.approx(1)),
        ("B", 0, None),
    ]


def test_beta_is_null_when_sector_variance_is_zero():
    rows = make_quotes("daily_return", [0.1, 0.3]) + make_quotes(
        "daily_return", [0.2, 0.0], bank="B"
    )
    assert (
        values(market.sector_beta(build_clean_prices(rows)), "beta", "correlation")
        == [(None, None)] * 2
    )


def test_as_of_join_uses_only_statements_received_before_trade_date():
    filings = [
        statement(
            "2023-Q2", roe_pct=1.0, received_at=parse_utc_timestamp("2024-01-02T00:00")
        ),
        statement(
            "2023-Q3",
            roe_pct=2.0,
            received_at=parse_utc_timestamp("2024-01-03T23:59:59.999999"),
        ),
        statement(
            "2023-Q2", roe_pct=3.0, received_at=parse_utc_timestamp("2024-01-04T12:00")
        ),
        statement(
            "2023-Q3", roe_pct=4.0, received_at=parse_utc_timestamp("2024-01-06T12:00")
        ),
    ]
    versions = cleaning.filter_complete_statements(
        make_input_df("raw_financials", filings)
    )
    joined_df = market.join_financials_as_of(
        build_clean_prices(make_quotes("close_price", [1] * 5)), versions
    )
    assert get_values_by_date(joined_df, "roe_pct") == [None, 1.0, 2.0, 2.0, 4.0]


def test_weekend_quote_does_not_split_trading_gap():
    prices = build_clean_prices(
        [quote("2024-01-03"), quote("2024-01-06"), quote("2024-01-10")]
    )
    listing = {
        "bank": "Alder",
        "listed_from": day("2024-01-02"),
        "listed_to": day("2024-01-14"),
    }
    gaps = calendars.trading_gaps(prices, make_input_df("banks", [listing]))
    assert values(gaps, "gap_start", "gap_end", "missing_days") == [
        (day("2024-01-02"), day("2024-01-02"), 1),
        (day("2024-01-04"), day("2024-01-09"), 4),
        (day("2024-01-11"), day("2024-01-12"), 2),
    ]


@pytest.mark.parametrize(
    "first, last, frequency, expected",
    [
        ("2024-01-05", "2024-01-08", "weekday", ["2024-01-05", "2024-01-08"]),
        ("2024-01-06", "2024-01-07", "weekday", []),
        ("2024-01-09", "2024-01-02", "weekday", []),
        ("2023-12-31", "2024-06-29", "quarter_end", ["2023-12-31", "2024-03-31"]),
    ],
)
def test_calendar_spine(spark, first, last, frequency, expected):
    spine = calendars.calendar_spine(
        spark.range(1), lit(day(first)), lit(day(last)), frequency, "date"
    )
    assert values(spine, "date") == list(map(day, expected))
