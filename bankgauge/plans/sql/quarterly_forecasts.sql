-- uses: fitted_trends
SELECT bank, metric, if(metric = 'Revenue_Bn', 'Revenue', 'NPA Ratio') AS metric_label,
    ((quarter_number + step) // 4)::INT AS forecast_year,
    ((quarter_number + step) % 4 + 1)::INT AS forecast_quarter,
    forecast_year || '-Q' || forecast_quarter AS period,
    round_even(round(greatest(fit, 0) * 1000, 6), 0) / 1000 AS forecast_value,
    round_even(round(greatest(fit - band, 0) * 1000, 6), 0) / 1000 AS lower_bound,
    round_even(round((fit + band) * 1000, 6), 0) / 1000 AS upper_bound,
    round_even(round(mape_pct * 100, 7), 0) / 100 AS model_mape_pct,
    CASE WHEN mape_pct < 5 THEN 'High' WHEN mape_pct < 10 THEN 'Medium' ELSE 'Low' END AS confidence
FROM (
    SELECT *, intercept + slope * (n + step) + curvature * (n + step) * (n + step) AS fit,
        0.03 * step * abs(fit) AS band
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS step FROM fitted_trends))
