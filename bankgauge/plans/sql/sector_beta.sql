-- uses: clean_prices
SELECT bank, year, count(*) AS return_days,
    CASE WHEN max(sector) - min(sector) < 1e-15 THEN NULL WHEN min(own) = max(own) THEN 0
        ELSE covar_samp(own, sector) / var_samp(sector) END AS beta,
    CASE WHEN beta IS NOT NULL AND min(own) < max(own) THEN corr(own, sector) END AS correlation
FROM (
    SELECT bank, year, daily_return AS own,
        avg(daily_return) OVER (PARTITION BY trade_date) AS sector
    FROM clean_prices
    WHERE daily_return IS NOT NULL)
GROUP BY bank, year
