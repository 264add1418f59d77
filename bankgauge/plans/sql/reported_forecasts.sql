-- uses: quarterly_forecasts
-- Forecasts cut to two places, where only an exact half is a tie.
SELECT *,
    CASE WHEN cents - floor(cents) = 0.5 THEN 2 * round(cents / 2) ELSE round(cents) END / 100
        AS reported
FROM (SELECT *, forecast_value * 100 AS cents FROM quarterly_forecasts)
