-- uses: institution_table
SELECT league_position, bank, revenue_bn, profit_margin_pct, npa_ratio_pct, roe_pct,
    overall_health_score, overall_rating
FROM institution_table
