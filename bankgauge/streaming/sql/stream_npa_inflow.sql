-- uses: clean_loans
SELECT bank, week_start, sum(notices)::BIGINT AS notice_count, count(*) AS loan_count,
    fsum(amount) / 1e6 AS exposure_mn
FROM (
    SELECT loan_id, date_trunc('week', effective_date)::DATE AS week_start,
        count(DISTINCT update_id) AS notices
    FROM loan_status_updates
    WHERE effective_date IS NOT NULL AND new_status IN ('90+ DPD', 'Written Off')
    GROUP BY ALL)
JOIN clean_loans USING (loan_id)
WHERE bank IS NOT NULL
GROUP BY bank, week_start
