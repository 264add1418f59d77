-- uses: price_indicators
SELECT * REPLACE (
        coalesce(volatility_30d, 0) AS volatility_30d,
        coalesce(ma_50, close_price) AS ma_50,
        coalesce(ma_200, close_price) AS ma_200),
    year(trade_date)::INT AS year, quarter(trade_date)::INT AS quarter,
    month(trade_date)::INT AS month, year(trade_date) || 'Q' || quarter(trade_date) AS yearq
FROM price_indicators
WHERE close_price > 0 AND volume IS NOT NULL
