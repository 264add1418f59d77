-- uses: clean_loans, bank_scorecard
SELECT chart, segment, count(*) AS loan_count, fsum(amount) / 1e6 AS exposure_mn,
    100 * avg(is_npa) AS npa_rate_pct
FROM (
    SELECT *, unnest(['loan_type', 'loan_region', 'loan_status']) AS chart,
        unnest([loan_type, loan_region, loan_status]) AS segment
    FROM clean_loans
    WHERE bank IN (SELECT bank FROM bank_scorecard WHERE overall_rating IN ('Weak', 'Critical')))
WHERE (chart = 'loan_type' OR loan_type IN ('Mortgage', 'Business Loan'))
    AND (chart = 'loan_region' OR loan_region IN ('UK', 'Europe'))
GROUP BY chart, segment
