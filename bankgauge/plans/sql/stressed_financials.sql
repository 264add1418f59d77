-- uses: clean_financials, accepted_shocks
WITH shocks AS (SELECT * FROM accepted_shocks WHERE shocked_metric <> 'daily_return'),
copies AS (
    SELECT *, unnest((SELECT list(DISTINCT scenario) FROM shocks)) AS scenario
    FROM clean_financials)
SELECT *,
    round_even(round(net_income_bn / nullif(revenue_bn, 0) * 100 * 100, 7), 0) / 100
        AS profit_margin_pct,
    CASE WHEN npa_ratio_pct < 2.5 THEN 'Healthy' WHEN npa_ratio_pct < 4 THEN 'Watch'
        ELSE 'Stressed' END AS npa_health
FROM (
    SELECT copies.scenario, bank, year, quarter,
        coalesce(income.shock_id, npa.shock_id) IS NOT NULL AS is_shocked, revenue_bn,
        coalesce(round_even(round(net_income_bn * income.shock_size * 1000, 6), 0) / 1000,
            net_income_bn) AS net_income_bn,
        least(15, greatest(0, coalesce(
            round_even(round(npa_ratio_pct * npa.shock_size * 1000, 6), 0) / 1000,
            npa_ratio_pct))) AS npa_ratio_pct
    FROM copies
    LEFT JOIN shocks AS income ON income.scenario = copies.scenario
        AND income.shocked_metric = 'net_income_bn'
        AND report_date BETWEEN income.start_date AND income.end_date
    LEFT JOIN shocks AS npa ON npa.scenario = copies.scenario
        AND npa.shocked_metric = 'npa_ratio_pct'
        AND report_date BETWEEN npa.start_date AND npa.end_date)
