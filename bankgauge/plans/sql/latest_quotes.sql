-- The last version of each bank's quote for a day, with non-finite numbers as null.
SELECT * REPLACE (
    CASE WHEN isfinite(open_price) THEN open_price END AS open_price,
    CASE WHEN isfinite(high_price) THEN high_price END AS high_price,
    CASE WHEN isfinite(low_price) THEN low_price END AS low_price,
    CASE WHEN isfinite(close_price) THEN close_price END AS close_price,
    CASE WHEN isfinite(daily_return) THEN daily_return END AS daily_return)
FROM raw_prices
WHERE bank IS NOT NULL AND trade_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY bank, trade_date ORDER BY received_at DESC, quote_id DESC) = 1
