-- uses: complete_statements
SELECT *,
    round_even(round(net_income_bn / nullif(revenue_bn, 0) * 100 * 100, 7), 0) / 100
        AS profit_margin_pct,
    CASE WHEN npa_ratio_pct < 2.5 THEN 'Healthy' WHEN npa_ratio_pct < 4 THEN 'Watch'
        ELSE 'Stressed' END AS npa_health
FROM (
    SELECT quarter, report_date, bank, greatest(revenue_bn, 0) AS revenue_bn, operating_cost_bn,
        net_income_bn, cost_to_income, least(greatest(npa_ratio_pct, 0), 15) AS npa_ratio_pct,
        roe_pct, least(greatest(capital_ratio_pct, 8), 25) AS capital_ratio_pct, year
    FROM complete_statements
    QUALIFY row_number() OVER (
        PARTITION BY bank, year, quarter ORDER BY received_at DESC, filing_id DESC) = 1)
