-- uses: clean_loans
SELECT breakdown, segment, count(*) AS loan_count, fsum(amount) / 1e6 AS exposure_mn,
    100 * fsum(amount) / (SELECT fsum(amount) FROM clean_loans) AS exposure_share_pct,
    100 * avg(is_npa) AS npa_rate_pct
FROM (
    SELECT amount, is_npa, unnest(['loan_type', 'loan_region', 'loan_status']) AS breakdown,
        unnest([loan_type, loan_region, loan_status]) AS segment
    FROM clean_loans)
GROUP BY breakdown, segment
