-- uses: clean_prices
SELECT bank, trade_date, close_price,
    start_price * product(factor) OVER (PARTITION BY bank ORDER BY trade_date) AS index_price
FROM (
    SELECT *,
        if(trade_date = min(trade_date) OVER (PARTITION BY bank), 1, 1 + coalesce(daily_return, 0))
            AS factor
    FROM clean_prices)
JOIN banks USING (bank)
WHERE isfinite(start_price) AND start_price > 0
