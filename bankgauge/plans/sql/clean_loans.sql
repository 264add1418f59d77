SELECT *,
    CASE WHEN loan_status IN ('90+ DPD', 'Written Off') THEN 1 ELSE 0 END AS is_npa,
    CASE WHEN amount <= 10000 THEN '<10K' WHEN amount <= 50000 THEN '10-50K'
        WHEN amount <= 200000 THEN '50-200K' WHEN amount <= 500000 THEN '200-500K'
        ELSE '500K+' END AS amount_band,
    year(issue_date)::INT AS issue_year, month(issue_date)::INT AS issue_month
FROM raw_loans
WHERE isfinite(amount) AND amount > 0 AND isfinite(interest_rate) AND interest_rate BETWEEN 1 AND 25
