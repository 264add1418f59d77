-- uses: complete_statements
SELECT filing_id, bank, year, quarter, row_number() OVER versions::INT AS version_no,
    received_at AS valid_from, lead(received_at) OVER versions AS valid_to,
    valid_to IS NULL AS is_current, revenue_bn, net_income_bn, npa_ratio_pct
FROM complete_statements
WINDOW versions AS (PARTITION BY bank, year, quarter ORDER BY received_at, filing_id)
