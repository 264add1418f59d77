-- uses: clean_prices
SELECT bank, make_date(year, month, 1) AS month_start, count(*) AS trading_days,
    arg_min(close_price, trade_date) AS first_close, arg_max(close_price, trade_date) AS last_close,
    min(close_price) AS min_close, max(close_price) AS max_close,
    sum(volume)::BIGINT AS total_volume
FROM clean_prices
GROUP BY bank, year, month
