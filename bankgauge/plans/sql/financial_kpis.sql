-- uses: clean_financials
SELECT *,
    CASE WHEN npa_qoq_change < -0.05 THEN 'Improving' WHEN npa_qoq_change > 0.05 THEN 'Worsening'
        ELSE 'Stable' END AS npa_trend,
    round_even(round((capital_ratio_pct - 8) * 100, 7), 0) / 100 AS capital_buffer_pct,
    CASE WHEN capital_ratio_pct >= 15 THEN 'Well Capitalised'
        WHEN capital_ratio_pct >= 10 THEN 'Adequately Capitalised'
        ELSE 'Under Pressure' END AS basel_status
FROM (
    SELECT *,
        (revenue_bn / nullif(lag(revenue_bn) OVER quarters, 0) - 1) * 100 AS revenue_growth_pct,
        (net_income_bn / nullif(lag(net_income_bn) OVER quarters, 0) - 1) * 100
            AS income_growth_pct,
        round_even(round((100 - cost_to_income) * 100, 7), 0) / 100 AS efficiency_score,
        (revenue_bn / nullif(lag(revenue_bn) OVER years, 0) - 1) * 100 AS revenue_yoy_pct,
        CASE WHEN profit_margin_pct > 25 THEN 'Excellent' WHEN profit_margin_pct > 15 THEN 'Good'
            WHEN profit_margin_pct > 8 THEN 'Fair' ELSE 'Poor' END AS profitability_rating,
        round_even(round((npa_ratio_pct - lag(npa_ratio_pct) OVER quarters) * 1000, 6), 0) / 1000
            AS npa_qoq_change
    FROM clean_financials
    WINDOW quarters AS (PARTITION BY bank ORDER BY year, quarter),
        years AS (PARTITION BY bank, quarter ORDER BY year))
