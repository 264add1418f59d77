-- uses: month_end_statuses
SELECT bank, from_status, to_status, count(*) AS move_count,
    count(*) / sum(count(*)) OVER (PARTITION BY bank, from_status) AS roll_rate
FROM (
    SELECT bank, status AS from_status,
        lead(status) OVER (PARTITION BY loan_id ORDER BY month_end) AS to_status
    FROM month_end_statuses)
WHERE to_status IS NOT NULL
GROUP BY bank, from_status, to_status
