-- uses: fitted_trends
SELECT bank, metric, n AS quarters,
    if(abs(intercept) <= 1e-10, 0, intercept) AS intercept,
    if(abs(slope) <= 1e-10, 0, slope) AS slope,
    if(abs(curvature) <= 1e-10, 0, curvature) AS curvature,
    if(mape_pct <= 1e-10, 0, mape_pct) AS mape_pct,
    if(abs(extended) <= 1e-10, 0, extended) AS next_value
FROM (SELECT *, intercept + slope * n + curvature * n * n AS extended FROM fitted_trends)
