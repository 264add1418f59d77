-- uses: clean_prices, clean_financials, clean_loans
SELECT bank, bool_or(origin = 'register') AS is_registered,
    count(*) FILTER (origin = 'prices') AS price_days,
    count(DISTINCT year) FILTER (origin = 'prices') AS price_years,
    count(*) FILTER (origin = 'statements') AS financial_quarters,
    count(DISTINCT year) FILTER (origin = 'statements') AS financial_years,
    count(*) FILTER (origin = 'loans') AS loan_count,
    financial_quarters > 0 AND loan_count > 0 AS in_scorecard
FROM (
    SELECT bank, 'register' AS origin, NULL AS year FROM banks
    UNION ALL SELECT bank, 'prices', year FROM clean_prices
    UNION ALL SELECT bank, 'statements', year FROM clean_financials
    UNION ALL SELECT bank, 'loans', NULL FROM clean_loans)
WHERE bank IS NOT NULL
GROUP BY bank
