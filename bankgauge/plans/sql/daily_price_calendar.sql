-- uses: listed_weekdays
SELECT bank, trade_date, first(close_price) OVER since_price AS close_price,
    CASE WHEN prices_so_far > 0 THEN row_number() OVER since_price - 1 END::INT AS weekdays_stale
FROM listed_weekdays
WINDOW since_price AS (PARTITION BY bank, prices_so_far ORDER BY trade_date)
