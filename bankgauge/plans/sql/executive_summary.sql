-- uses: bank_scorecard
WITH sector AS (
    SELECT count(*) AS banks, favg(npa_ratio_pct) AS npa, favg(capital_ratio_pct) AS capital,
        favg(roe_pct) AS roe, avg(overall_health_score) AS score,
        count(*) FILTER (overall_rating = 'Strong') AS strong,
        count(*) FILTER (overall_rating IN ('Weak', 'Critical')) AS stressed
    FROM bank_scorecard
    HAVING count(*) > 0)
SELECT *,
    CASE WHEN status IN ('Healthy', 'Strong') THEN 'green' WHEN status = 'Watch' THEN 'amber'
        ELSE 'grey' END AS status_colour
FROM (
    SELECT 'Average NPA Ratio' AS metric, npa AS metric_value,
        printf('%.2f%%', round_even(round(npa * 100, 7), 0) / 100) AS value_text,
        '< 3.0%' AS benchmark, if(npa >= 3, 'Watch', 'Healthy') AS status
    FROM sector
    UNION ALL
    SELECT 'Average Capital Ratio', capital,
        printf('%.2f%%', round_even(round(capital * 100, 7), 0) / 100),
        '≥ 10.5%', if(capital >= 10.5, 'Adequate', 'Below')
    FROM sector
    UNION ALL
    SELECT 'Average ROE', roe, printf('%.2f%%', round_even(round(roe * 100, 7), 0) / 100),
        '≥ 10.0%', if(roe >= 10, 'Adequate', 'Below')
    FROM sector
    UNION ALL
    SELECT 'Portfolio Health Score', score,
        printf('%.1f/100', round_even(round(score * 10, 8), 0) / 10),
        '≥ 70', if(score >= 70, 'Strong', 'Watch')
    FROM sector
    UNION ALL
    SELECT 'Banks Rated Strong', strong, strong || ' of ' || banks, '≥ 3 of ' || banks,
        if(strong >= 3, 'Good', 'Monitor')
    FROM sector
    UNION ALL
    SELECT 'Banks Under Stress', stressed, stressed || ' of ' || banks, '0 of ' || banks,
        if(stressed > 0, 'Elevated', 'Clear')
    FROM sector)
