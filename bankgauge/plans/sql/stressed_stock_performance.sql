-- uses: stressed_prices, stock_performance
SELECT scenario, bank, year, annual_return_pct AS base_return_pct,
    round_even(round((growth - 1) * 100 * 100, 7), 0) / 100 AS stressed_return_pct,
    round_even(round((base_low - 1) * 100 * 100, 7), 0) / 100 AS base_drawdown_pct,
    round_even(round((stressed_low - 1) * 100 * 100, 7), 0) / 100 AS stressed_drawdown_pct
FROM (
    SELECT scenario, bank, year, product(1 + stressed_return) AS growth,
        min(base_price / base_peak) FILTER (base_peak > 0) AS base_low,
        min(stressed_price / stressed_peak) FILTER (stressed_peak > 0) AS stressed_low
    FROM (
        SELECT *, year(trade_date)::INT AS year, max(base_price) OVER so_far AS base_peak,
            max(stressed_price) OVER so_far AS stressed_peak
        FROM stressed_prices
        WINDOW so_far AS (PARTITION BY scenario, bank, year(trade_date) ORDER BY trade_date))
    GROUP BY scenario, bank, year)
JOIN stock_performance USING (bank, year)
