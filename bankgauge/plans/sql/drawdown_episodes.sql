-- uses: clean_prices
WITH days AS (
    SELECT bank, trade_date, close_price, row_number() OVER in_order AS place,
        lag(trade_date) OVER in_order AS previous_date,
        lag(close_price) OVER in_order AS previous_close,
        lead(trade_date) OVER in_order AS next_date
    FROM clean_prices
    WINDOW in_order AS (PARTITION BY bank ORDER BY trade_date)
    QUALIFY close_price < max(close_price) OVER in_order)
SELECT bank, min(previous_date) AS peak_date, arg_min(previous_close, trade_date) AS peak_close,
    first(trade_date ORDER BY close_price, trade_date) AS trough_date,
    min(close_price) AS trough_close, (trough_close / peak_close - 1) * 100 AS depth_pct,
    count(*) AS days_under_water, last(next_date ORDER BY trade_date) AS recovery_date
FROM (SELECT *, place - row_number() OVER (PARTITION BY bank ORDER BY trade_date) AS run FROM days)
GROUP BY bank, run
