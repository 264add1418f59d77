SELECT quote_id, trade_date, nullif(bank, '') AS bank, nullif(ticker, '') AS ticker,
    CASE WHEN isfinite(open_price) THEN open_price END AS open_price,
    CASE WHEN isfinite(high_price) THEN high_price END AS high_price,
    CASE WHEN isfinite(low_price) THEN low_price END AS low_price,
    CASE WHEN isfinite(close_price) THEN close_price END AS close_price,
    volume, CASE WHEN isfinite(daily_return) THEN daily_return END AS daily_return
FROM raw_prices
