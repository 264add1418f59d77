-- uses: clean_loans
SELECT *,
    CASE WHEN drill_depth > 0 THEN 100 * exposure_mn / sum(exposure_mn) OVER (PARTITION BY
        drill_depth, if(drill_depth > 1, bank, NULL), if(drill_depth > 2, loan_type, NULL))
    END AS parent_share_pct
FROM (
    SELECT (3 - bit_count(grouping(bank, loan_type, loan_region)))::INT AS drill_depth,
        bank, loan_type, loan_region, count(*) AS loan_count, fsum(amount) / 1e6 AS exposure_mn,
        sum(is_npa)::BIGINT AS npa_count, 100 * avg(is_npa) AS npa_rate_pct
    FROM clean_loans
    GROUP BY ROLLUP (bank, loan_type, loan_region)
    HAVING count(*) > 0)
