-- uses: accepted_lines
SELECT line_id, field[1] AS bank, field[2] AS loan_type, nullif(field[3], 'NaN')::DOUBLE AS amount,
    nullif(field[4], 'NaN')::DOUBLE AS interest_rate, field[5]::DATE AS issue_date,
    field[6]::INT AS tenor_years, field[7] AS loan_status, field[8] AS loan_region
FROM accepted_lines
WHERE feed = 'loans'
