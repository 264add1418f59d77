-- uses: quarterly_forecasts, csv_ingest_financials
WITH delivered AS (
    SELECT *, year(report_date) || '-Q' || quarter(report_date) AS period
    FROM csv_ingest_financials
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY bank, period))
SELECT metric, period, confidence, count(*) AS bank_count,
    100 * avg(abs(forecast_value - actual) / nullif(actual, 0)) AS mape_pct,
    100 * avg((actual BETWEEN lower_bound AND upper_bound)::INT) AS in_band_pct
FROM quarterly_forecasts
JOIN (
    SELECT bank, period, unnest(['Revenue_Bn', 'NPA_Ratio_Pct']) AS metric,
        unnest([greatest(revenue_bn, 0), least(greatest(npa_ratio_pct, 0), 15)]) AS actual
    FROM delivered) USING (bank, metric, period)
GROUP BY metric, period, confidence
