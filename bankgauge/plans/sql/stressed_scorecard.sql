-- uses: stressed_financials, bank_scorecard, newest_kpis, scorecard_history
SELECT scenario, bank, base.overall_health_score AS base_score, base.overall_rating AS base_rating,
    capital_points + roe_points
        + CASE WHEN shocked.profit_margin_pct > 25 THEN 25
            WHEN shocked.profit_margin_pct > 15 THEN 18
            WHEN shocked.profit_margin_pct > 8 THEN 10 ELSE 3 END
        + CASE shocked.npa_health WHEN 'Healthy' THEN 25 WHEN 'Watch' THEN 15 ELSE 5 END
        AS stressed_score,
    CASE WHEN stressed_score >= 80 THEN 'Strong' WHEN stressed_score >= 60 THEN 'Stable'
        WHEN stressed_score >= 40 THEN 'Weak' ELSE 'Critical' END AS stressed_rating,
    CASE WHEN stressed_rating = base_rating THEN 'same' WHEN stressed_score < base_score THEN 'down'
        ELSE 'up' END AS rating_move,
    total_exposure_mn
FROM stressed_financials AS shocked
JOIN (SELECT bank, year, quarter FROM newest_kpis) USING (bank, year, quarter)
JOIN scorecard_history USING (bank, year, quarter)
JOIN bank_scorecard AS base USING (bank)
