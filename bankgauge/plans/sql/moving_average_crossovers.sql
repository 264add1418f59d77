-- uses: price_indicators
SELECT bank, trade_date, if(ma_50 > ma_200, 'up', 'down') AS direction, ma_50, ma_200
FROM price_indicators
WHERE ma_50 <> ma_200
QUALIFY direction <> lag(direction) OVER (PARTITION BY bank ORDER BY trade_date)
