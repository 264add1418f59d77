-- uses: bank_scorecard
SELECT 'rated_strong' AS finding, bank, overall_health_score::DOUBLE AS figure
FROM bank_scorecard WHERE overall_rating = 'Strong'
UNION ALL
SELECT 'under_stress', bank, cost_to_income
FROM bank_scorecard WHERE overall_rating IN ('Weak', 'Critical')
UNION ALL
SELECT 'highest_npa', bank, npa_ratio_pct
FROM bank_scorecard QUALIFY npa_ratio_pct = max(npa_ratio_pct) OVER ()
UNION ALL
SELECT 'at_capital_floor', bank, capital_ratio_pct
FROM bank_scorecard WHERE capital_ratio_pct <= 8
