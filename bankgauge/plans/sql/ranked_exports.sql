-- uses: institution_table
SELECT unnest(['bank_scorecard', 'institution_table', 'capital_adequacy', 'asset_quality'])
        AS export_name,
    league_position::BIGINT AS record_no, nullif(bank, '') AS bank,
    unnest([overall_health_score, overall_health_score, capital_ratio_pct, npa_ratio_pct]) AS figure
FROM institution_table
