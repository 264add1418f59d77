-- uses: bank_scorecard
SELECT row_number() OVER (ORDER BY overall_health_score DESC, bank)::INT AS league_position,
    bank, revenue_bn, profit_margin_pct, npa_ratio_pct, roe_pct, capital_ratio_pct, npa_health,
    basel_status, overall_rating, overall_health_score,
    CASE WHEN npa_ratio_pct < 2 THEN 'green' WHEN npa_ratio_pct < 4 THEN 'amber'
        ELSE 'red' END AS npa_colour,
    CASE WHEN roe_pct >= 12 THEN 'green' WHEN roe_pct >= 8 THEN 'amber'
        ELSE 'red' END AS roe_colour,
    CASE WHEN capital_ratio_pct >= 15 THEN 'green' WHEN capital_ratio_pct >= 10 THEN 'amber'
        ELSE 'red' END AS capital_colour,
    CASE overall_rating WHEN 'Strong' THEN 'green' WHEN 'Stable' THEN 'blue'
        ELSE 'red' END AS rating_colour
FROM bank_scorecard
