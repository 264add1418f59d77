-- uses: clean_prices, clean_financials, loan_kpis, bank_scorecard, quarterly_forecasts
-- What a full run gives. A refresh must equal it, run over raw and delivered rows together.
SELECT bank, coalesce(price_days, 0) AS price_days, coalesce(quarters, 0) AS financial_quarters,
    coalesce(total_loans, 0) AS loan_count, ma_200, npa_rate_pct, score AS score_after,
    forecast_period, forecast_revenue_bn
FROM (
    SELECT bank, count(*) AS price_days, arg_max(ma_200, trade_date) AS ma_200
    FROM clean_prices GROUP BY bank)
FULL JOIN (SELECT bank, count(*) AS quarters FROM clean_financials GROUP BY bank) USING (bank)
FULL JOIN loan_kpis USING (bank)
LEFT JOIN (SELECT bank, overall_health_score AS score FROM bank_scorecard) USING (bank)
LEFT JOIN (
    SELECT bank, period AS forecast_period, forecast_value AS forecast_revenue_bn
    FROM quarterly_forecasts
    WHERE metric = 'Revenue_Bn'
    QUALIFY row_number() OVER (PARTITION BY bank ORDER BY forecast_year, forecast_quarter) = 1
) USING (bank)
