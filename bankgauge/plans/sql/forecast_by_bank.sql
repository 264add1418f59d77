-- uses: reported_forecasts
SELECT * EXCLUDE (confidence), confidence
FROM (
    PIVOT reported_forecasts
    ON 'forecast_' || forecast_year || '_q' || forecast_quarter
    USING max(reported)
    GROUP BY bank, metric, confidence)
