-- uses: metric_series, expanding_fits
-- The quadratic through each whole series, with its in-sample error.
SELECT bank, metric, quarter_number, n, intercept, slope, curvature,
    CASE WHEN n <= 3 THEN 0
        ELSE 100 * avg(if(miss < 1e-11, 0, miss) / greatest(abs(actual), pow(2, -52)))
    END AS mape_pct
FROM (
    SELECT fit.* EXCLUDE (actual), point.actual,
        abs(point.actual - intercept - slope * t - curvature * t * t) AS miss
    FROM expanding_fits AS fit
    JOIN metric_series AS point USING (bank, metric)
    WHERE is_last)
GROUP BY bank, metric, quarter_number, n, intercept, slope, curvature
