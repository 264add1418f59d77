-- uses: complete_statements, latest_quotes
SELECT 'raw_prices' AS table_name,
    unnest(['missing_key', 'bad_close', 'missing_volume', 'repeated_key', 'unknown_bank'])
        AS rule_name,
    count(*) AS checked_rows,
    unnest([
        count(*) FILTER (bank IS NULL OR trade_date IS NULL),
        count(*) FILTER (close_price IS NULL OR NOT isfinite(close_price) OR close_price <= 0),
        count(*) FILTER (volume IS NULL),
        count(*) FILTER (bank IS NOT NULL AND trade_date IS NOT NULL)
            - (SELECT count(*) FROM latest_quotes),
        count(bank) FILTER (bank NOT IN (SELECT bank FROM banks))]) AS failed_rows
FROM raw_prices
UNION ALL
SELECT 'raw_financials',
    unnest(['incomplete', 'negative_revenue', 'npa_out_of_range', 'capital_out_of_range',
        'unknown_bank']),
    count(*),
    unnest([
        count(*) FILTER (filing_id NOT IN (SELECT filing_id FROM complete_statements)),
        count(*) FILTER (isfinite(revenue_bn) AND revenue_bn < 0),
        count(*) FILTER (isfinite(npa_ratio_pct) AND npa_ratio_pct NOT BETWEEN 0 AND 15),
        count(*) FILTER (isfinite(capital_ratio_pct) AND capital_ratio_pct NOT BETWEEN 8 AND 25),
        count(bank) FILTER (bank NOT IN (SELECT bank FROM banks))])
FROM raw_financials
UNION ALL
SELECT 'raw_loans', unnest(['bad_amount', 'bad_rate', 'unknown_status', 'unknown_bank']), count(*),
    unnest([
        count(*) FILTER (amount IS NULL OR NOT isfinite(amount) OR amount <= 0),
        count(*) FILTER (interest_rate IS NULL OR NOT isfinite(interest_rate)
            OR interest_rate NOT BETWEEN 1 AND 25),
        count(*) FILTER (loan_status IS NULL OR loan_status NOT IN (
            'Current', '30-day DPD', '60-day DPD', '90+ DPD', 'Written Off')),
        count(bank) FILTER (bank NOT IN (SELECT bank FROM banks))])
FROM raw_loans
