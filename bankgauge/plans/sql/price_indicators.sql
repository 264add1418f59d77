-- uses: latest_quotes
SELECT *,
    CASE WHEN volatility_30d > 0.30 THEN 'High' WHEN volatility_30d > 0.15 THEN 'Medium'
        ELSE 'Low' END AS risk_flag
FROM (
    SELECT trade_date, bank, ticker, open_price, high_price, low_price, close_price, volume,
        daily_return,
        CASE WHEN count(daily_return) OVER last_30 < 30 THEN NULL
            WHEN min(daily_return) OVER last_30 = max(daily_return) OVER last_30 THEN 0
            ELSE stddev_samp(daily_return) OVER last_30 * sqrt(252) END AS volatility_30d,
        CASE WHEN count(close_price) OVER last_50 = 50
            THEN round_even(round(avg(close_price) OVER last_50 * 100, 7), 0) / 100 END AS ma_50,
        CASE WHEN count(close_price) OVER last_200 = 200
            THEN round_even(round(avg(close_price) OVER last_200 * 100, 7), 0) / 100 END AS ma_200
    FROM latest_quotes
    WINDOW last_30 AS (PARTITION BY bank ORDER BY trade_date ROWS 29 PRECEDING),
        last_50 AS (PARTITION BY bank ORDER BY trade_date ROWS 49 PRECEDING),
        last_200 AS (PARTITION BY bank ORDER BY trade_date ROWS 199 PRECEDING))
