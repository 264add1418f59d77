-- uses: clean_prices
SELECT bank, year,
    round_even(round(coalesce(sharpe, 0) * 1000, 6), 0) / 1000 AS sharpe_ratio,
    round_even(round((coalesce(growth, 1) - 1) * 100 * 100, 7), 0) / 100 AS annual_return_pct,
    round_even(round(drawdown * 100 * 100, 7), 0) / 100 AS max_drawdown_pct,
    round_even(round(volatility * 100 * 100, 7), 0) / 100 AS avg_volatility_pct
FROM (
    SELECT bank, year,
        CASE WHEN min(daily_return) < max(daily_return)
            THEN avg(daily_return - 0.02 / 252) / stddev_samp(daily_return) * sqrt(252)
        END AS sharpe,
        product(1 + daily_return) AS growth, min(close_price / peak - 1) AS drawdown,
        avg(volatility_30d) AS volatility
    FROM (
        SELECT *, max(close_price) OVER (PARTITION BY bank, year ORDER BY trade_date) AS peak
        FROM clean_prices)
    GROUP BY bank, year)
