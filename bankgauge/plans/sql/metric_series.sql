-- uses: clean_financials
-- The two forecast series of each bank, numbered from 0.
SELECT *, row_number() OVER (PARTITION BY bank, metric ORDER BY quarter_number) - 1 AS t
FROM (
    SELECT bank, year * 4 + quarter - 1 AS quarter_number,
        unnest(['Revenue_Bn', 'NPA_Ratio_Pct']) AS metric,
        unnest([revenue_bn, npa_ratio_pct]) AS actual
    FROM clean_financials)
