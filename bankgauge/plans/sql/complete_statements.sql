-- Every version of a statement that lacks nothing, once.
SELECT DISTINCT *, year(report_date)::INT AS year, quarter(report_date)::INT AS quarter
FROM raw_financials
WHERE quarter_label IS NOT NULL AND report_date IS NOT NULL AND bank IS NOT NULL
    AND isfinite(revenue_bn) AND isfinite(operating_cost_bn) AND isfinite(net_income_bn)
    AND isfinite(cost_to_income) AND isfinite(npa_ratio_pct) AND isfinite(roe_pct)
    AND isfinite(capital_ratio_pct)
