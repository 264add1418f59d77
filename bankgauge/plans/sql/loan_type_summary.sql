-- uses: clean_loans
SELECT row_number() OVER (ORDER BY exposure_mn DESC, loan_type NULLS LAST)::INT
    AS exposure_position, *
FROM (
    SELECT loan_type, count(*) AS loan_count,
        round(round(fsum(amount) / 1e6 * 100, 7)) / 100 AS exposure_mn,
        round(round(avg(is_npa) * 100 * 100, 7)) / 100 AS npa_rate_pct
    FROM clean_loans
    GROUP BY loan_type)
