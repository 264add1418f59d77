-- uses: price_indicators, latest_quotes
SELECT bank, trade_date, quote_id, merge_action, close_price, daily_return, volatility_30d, ma_50,
    ma_200, risk_flag
FROM price_indicators
JOIN (SELECT bank, trade_date, quote_id FROM latest_quotes) USING (bank, trade_date)
JOIN (
    SELECT bank, trade_date,
        CASE WHEN min(received_at) >= TIMESTAMPTZ '2024-10-01 00:00:00+00' THEN 'inserted'
            WHEN max(received_at) >= TIMESTAMPTZ '2024-10-01 00:00:00+00' THEN 'updated'
            ELSE 'kept' END AS merge_action
    FROM raw_prices
    GROUP BY bank, trade_date) USING (bank, trade_date)
