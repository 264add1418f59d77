-- uses: clean_prices
SELECT bank, ticker, count(*) AS trading_days,
    round(round(min(close_price) * 100, 7)) / 100 AS min_close,
    round(round(max(close_price) * 100, 7)) / 100 AS max_close,
    round(round(favg(close_price) * 100, 7)) / 100 AS avg_close,
    round(round(avg(volatility_30d) * 100 * 100, 7)) / 100 AS avg_vol_pct
FROM clean_prices
GROUP BY bank, ticker
