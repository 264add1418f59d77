-- uses: reported_forecasts
SELECT bank, first_period, path[1] AS revenue_1, path[2] AS revenue_2, path[3] AS revenue_3,
    path[4] AS revenue_4, confidence,
    CASE confidence WHEN 'High' THEN 'green' WHEN 'Medium' THEN 'amber' ELSE 'red' END
        AS confidence_colour
FROM (
    SELECT bank, min(period) AS first_period, list(reported ORDER BY period) AS path,
        arg_min(confidence, period) AS confidence
    FROM reported_forecasts
    WHERE metric = 'Revenue_Bn'
    GROUP BY bank)
