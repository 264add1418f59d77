-- uses: month_end_statuses, status_roll_rates
WITH RECURSIVE expected AS (
    SELECT bank, 0 AS months_ahead, status, count(*)::DOUBLE AS loans
    FROM month_end_statuses
    WHERE month_end = DATE '2025-12-31'
    GROUP BY bank, status
    UNION ALL
    SELECT expected.bank, months_ahead + 1, coalesce(to_status, status),
        sum(loans * coalesce(roll_rate, 1))
    FROM expected
    LEFT JOIN status_roll_rates AS rates ON rates.bank = expected.bank AND from_status = status
    WHERE months_ahead < 12
    GROUP BY ALL)
SELECT bank, months_ahead, sum(if(status = 'Current', loans, 0)) AS expected_current,
    sum(if(status IN ('30-day DPD', '60-day DPD'), loans, 0)) AS expected_overdue,
    sum(if(status IN ('90+ DPD', 'Written Off'), loans, 0)) AS expected_npa,
    100 * expected_npa / sum(loans) AS npa_rate_pct
FROM expected
WHERE months_ahead > 0
GROUP BY bank, months_ahead
