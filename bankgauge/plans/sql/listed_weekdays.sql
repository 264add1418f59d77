-- uses: clean_prices
-- Every weekday of every listing, with that day's close if there is one.
SELECT bank, trade_date, close_price,
    count(close_price) OVER (PARTITION BY bank ORDER BY trade_date) AS prices_so_far
FROM (
    SELECT bank,
        listed_from + unnest(range(coalesce(listed_to, DATE '2024-12-31') - listed_from + 1))::INT
            AS trade_date
    FROM banks)
LEFT JOIN clean_prices USING (bank, trade_date)
WHERE isodow(trade_date) <= 5
