-- uses: executive_summary, institution_table, capital_adequacy, asset_quality
-- uses: revenue_outlook, loan_book_table
WITH figures AS (
    SELECT 'institution_table' AS section, bank,
        unnest(['revenue_bn', 'profit_margin_pct', 'npa_ratio_pct', 'roe_pct', 'capital_ratio_pct',
            'overall_health_score']) AS field_name,
        unnest([revenue_bn, profit_margin_pct, npa_ratio_pct, roe_pct, capital_ratio_pct,
            overall_health_score]) AS figure
    FROM institution_table
    UNION ALL
    SELECT 'capital_adequacy', bank, unnest(['capital_ratio_pct', 'minimum_pct', 'buffer_pct']),
        unnest([capital_ratio_pct, minimum_pct, buffer_pct])
    FROM capital_adequacy
    UNION ALL
    SELECT 'asset_quality', bank, unnest(['npa_ratio_pct', 'total_exposure_mn', 'npa_count']),
        unnest([npa_ratio_pct, total_exposure_mn, npa_count])
    FROM asset_quality
    UNION ALL
    SELECT 'revenue_outlook', bank, unnest(['revenue_1', 'revenue_2', 'revenue_3', 'revenue_4']),
        unnest([revenue_1, revenue_2, revenue_3, revenue_4])
    FROM revenue_outlook
    UNION ALL
    SELECT 'loan_book_table', bank,
        unnest(['total_loans', 'total_exposure_mn', 'avg_loan_size', 'avg_interest_rate',
            'npa_count', 'npa_rate_pct']),
        unnest([total_loans, total_exposure_mn, avg_loan_size, avg_interest_rate, npa_count,
            npa_rate_pct])
    FROM loan_book_table)
SELECT *,
    (SELECT 'Q' || quarter || ' ' || year FROM clean_financials
        ORDER BY year DESC, quarter DESC LIMIT 1) AS reporting_period,
    '31 March 2025' AS report_day
FROM (
    SELECT section, bank AS subject, field_name,
        coalesce(
            CASE WHEN figure < 0 THEN '-' WHEN field_name = 'buffer_pct' THEN '+' ELSE '' END
            || CASE
                WHEN field_name IN ('total_loans', 'avg_loan_size')
                    THEN format('{:,}', figure::BIGINT)
                WHEN field_name IN ('overall_health_score', 'npa_count') THEN printf('%.0f', figure)
                WHEN field_name IN ('profit_margin_pct', 'roe_pct', 'capital_ratio_pct',
                    'minimum_pct', 'buffer_pct', 'total_exposure_mn')
                    THEN printf('%.1f', abs(figure))
                ELSE printf('%.2f', abs(figure)) END
            || if(field_name = 'avg_interest_rate' OR suffix(field_name, '_pct'), '%', ''),
            '—') AS cell_text
    FROM figures
    UNION ALL
    SELECT 'executive_summary', metric, 'value_text', value_text FROM executive_summary)
