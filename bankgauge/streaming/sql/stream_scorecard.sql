-- uses: bank_scorecard, complete_statements
SELECT bank, filing_id, year || '-Q' || quarter AS period, overall_health_score, overall_rating,
    portfolio_health
FROM bank_scorecard
JOIN complete_statements USING (bank)
QUALIFY row_number() OVER (
    PARTITION BY bank ORDER BY year DESC, quarter DESC, received_at DESC, filing_id DESC) = 1
