-- uses: financial_kpis
SELECT *,
    profit_points + npa_points + capital_points + roe_points AS overall_health_score,
    CASE WHEN overall_health_score >= 80 THEN 'Strong' WHEN overall_health_score >= 60 THEN 'Stable'
        WHEN overall_health_score >= 40 THEN 'Weak' ELSE 'Critical' END AS overall_rating,
    overall_health_score
        - lag(overall_health_score) OVER (PARTITION BY bank ORDER BY year, quarter) AS score_change,
    rank() OVER (PARTITION BY year, quarter ORDER BY overall_health_score DESC)::INT AS quarter_rank
FROM (
    SELECT bank, year, quarter,
        CASE profitability_rating WHEN 'Excellent' THEN 25 WHEN 'Good' THEN 18 WHEN 'Fair' THEN 10
            ELSE 3 END AS profit_points,
        CASE npa_health WHEN 'Healthy' THEN 25 WHEN 'Watch' THEN 15 ELSE 5 END AS npa_points,
        CASE basel_status WHEN 'Well Capitalised' THEN 25 WHEN 'Adequately Capitalised' THEN 15
            ELSE 5 END AS capital_points,
        CASE WHEN roe_pct > 12 THEN 25 WHEN roe_pct > 9 THEN 18 WHEN roe_pct > 6 THEN 10
            ELSE 3 END AS roe_points
    FROM financial_kpis)
