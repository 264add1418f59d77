-- uses: metric_series, expanding_fits
SELECT bank, metric, horizon, count(*) AS case_count,
    100 * avg(abs(greatest(published, 0) - outcome) / outcome) AS published_mape_pct,
    100 * avg(abs(greatest(aligned, 0) - outcome) / outcome) AS aligned_mape_pct,
    100 * avg(abs(naive - outcome) / outcome) AS naive_mape_pct
FROM (
    SELECT bank, metric, later.quarter_number - fit.quarter_number AS horizon,
        later.actual AS outcome, fit.actual AS naive,
        intercept + slope * (n + horizon) + curvature * pow(n + horizon, 2) AS published,
        intercept + slope * (n + horizon - 1) + curvature * pow(n + horizon - 1, 2) AS aligned
    FROM expanding_fits AS fit
    JOIN metric_series AS later USING (bank, metric)
    WHERE n >= 8 AND horizon BETWEEN 1 AND 4 AND later.actual <> 0)
GROUP BY bank, metric, horizon
