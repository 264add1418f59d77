-- uses: month_end_statuses
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT loan.*, coalesce('=' || loan_type, '') AS product, status,
        lead(status) OVER (PARTITION BY loan_id ORDER BY month_end) AS next_status,
        CASE WHEN status = 'Current' THEN 1 WHEN status IN ('90+ DPD', 'Written Off') THEN 3
            ELSE 2 END AS stage
    FROM month_end_statuses
    JOIN clean_loans AS loan USING (loan_id)),
rates AS MATERIALIZED (
    SELECT product, status, next_status,
        count(*) / sum(count(*)) OVER (PARTITION BY product, status) AS rate
    FROM moves
    WHERE next_status IS NOT NULL AND stage < 3
    GROUP BY product, status, next_status),
first_defaults AS (
    SELECT product, status, 1 AS month, sum(rate) AS chance
    FROM rates
    WHERE next_status IN ('90+ DPD', 'Written Off')
    GROUP BY product, status
    UNION ALL
    SELECT rates.product, rates.status, month + 1, sum(rate * chance)
    FROM first_defaults AS later
    JOIN rates ON rates.product = later.product AND next_status = later.status
    WHERE month < 360
    GROUP BY rates.product, rates.status, month),
chances AS (
    SELECT bank, stage, amount, CASE WHEN stage = 3 THEN 1 ELSE coalesce(sum(chance), 0) END AS chance
    FROM (
        SELECT *, CASE WHEN stage = 2
            THEN least(greatest(12 * (issue_year + tenor_years::BIGINT - 2026) + issue_month, 12), 360)
            ELSE 12 END AS horizon
        FROM moves
        WHERE next_status IS NULL) AS loan
    LEFT JOIN first_defaults AS path
        ON path.product = loan.product AND path.status = loan.status AND month <= horizon
    GROUP BY loan_id, bank, stage, amount)
SELECT bank, stage, count(*) AS loan_count, fsum(amount) / 1e6 AS exposure_mn,
    fsum(amount * chance * 0.45) / 1e6 AS provision_mn
FROM chances
GROUP BY bank, stage
