-- uses: financial_kpis, newest_kpis, quarterly_forecasts
SELECT *, worsening_streak >= 2 AS npa_rising, npa_ratio_pct >= 4 AS npa_stressed,
    forecast_npa_pct >= 4 AS forecast_stressed, capital_ratio_pct < 10.5 AS capital_short
FROM (SELECT bank, period, npa_ratio_pct, capital_ratio_pct FROM newest_kpis)
JOIN (
    SELECT bank,
        list_position(list(npa_trend = 'Worsening' ORDER BY year DESC, quarter DESC), false) - 1
            AS worsening_streak
    FROM financial_kpis
    GROUP BY bank) USING (bank)
JOIN (
    SELECT bank, arg_max(forecast_value, period) AS forecast_npa_pct
    FROM quarterly_forecasts
    WHERE metric = 'NPA_Ratio_Pct'
    GROUP BY bank) USING (bank)
WHERE npa_rising OR npa_stressed OR forecast_stressed OR capital_short
