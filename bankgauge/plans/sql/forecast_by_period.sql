-- uses: newest_kpis, quarterly_forecasts
SELECT metric, period,
    max(forecast_value) FILTER (place = 1) AS bank_1,
    max(forecast_value) FILTER (place = 2) AS bank_2,
    max(forecast_value) FILTER (place = 3) AS bank_3,
    max(forecast_value) FILTER (place = 4) AS bank_4,
    max(forecast_value) FILTER (place = 5) AS bank_5
FROM quarterly_forecasts
JOIN (SELECT bank, row_number() OVER (ORDER BY revenue_bn DESC, bank) AS place FROM newest_kpis)
    USING (bank)
WHERE place <= 5
GROUP BY metric, period
