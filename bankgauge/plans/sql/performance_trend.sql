-- uses: clean_financials, quarterly_forecasts
SELECT bank, year, quarter, year || '-Q' || quarter AS period, false AS is_forecast, revenue_bn,
    profit_margin_pct, cost_to_income, NULL::DOUBLE AS lower_bound, NULL::DOUBLE AS upper_bound
FROM clean_financials
UNION ALL
SELECT bank, forecast_year, forecast_quarter, period, true, forecast_value, NULL, NULL, lower_bound,
    upper_bound
FROM quarterly_forecasts
WHERE metric = 'Revenue_Bn'
