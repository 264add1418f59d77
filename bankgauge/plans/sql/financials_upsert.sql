-- uses: financial_kpis, restatement_history
SELECT bank, year, quarter, filing_id, merge_action, revenue_bn, net_income_bn, npa_ratio_pct,
    profit_margin_pct, revenue_growth_pct, revenue_yoy_pct, npa_qoq_change, npa_trend, basel_status
FROM financial_kpis
JOIN (
    SELECT bank, year, quarter, arg_max(filing_id, version_no) AS filing_id,
        CASE WHEN min(valid_from) >= TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN 'inserted'
            WHEN max(valid_from) >= TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN 'updated'
            ELSE 'kept' END AS merge_action
    FROM restatement_history
    GROUP BY bank, year, quarter) USING (bank, year, quarter)
