-- uses: accepted_lines
SELECT line_id, field[1] AS quarter_label, field[2]::DATE AS report_date, field[3] AS bank,
    nullif(field[4], 'NaN')::DOUBLE AS revenue_bn,
    nullif(field[5], 'NaN')::DOUBLE AS operating_cost_bn,
    nullif(field[6], 'NaN')::DOUBLE AS net_income_bn,
    nullif(field[7], 'NaN')::DOUBLE AS cost_to_income,
    nullif(field[8], 'NaN')::DOUBLE AS npa_ratio_pct,
    nullif(field[9], 'NaN')::DOUBLE AS roe_pct,
    nullif(field[10], 'NaN')::DOUBLE AS capital_ratio_pct
FROM accepted_lines
WHERE feed = 'financials'
