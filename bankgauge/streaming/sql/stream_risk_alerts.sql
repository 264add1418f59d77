-- uses: price_indicators
SELECT bank, min(trade_date) AS alert_start, max(trade_date) AS alert_end, count(*) AS alert_days,
    max(volatility_30d) AS peak_volatility, bool_or(is_last) AS is_open
FROM (
    SELECT *, trade_date = max(trade_date) OVER (PARTITION BY bank) AS is_last,
        row_number() OVER (PARTITION BY bank ORDER BY trade_date)
            - row_number() OVER (PARTITION BY bank, risk_flag ORDER BY trade_date) AS run
    FROM price_indicators)
WHERE risk_flag = 'High'
GROUP BY bank, run
