-- uses: listed_weekdays
SELECT bank, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS missing_days
FROM listed_weekdays
WHERE close_price IS NULL
GROUP BY bank, prices_so_far
