-- uses: clean_prices, complete_statements
SELECT price.bank, trade_date, close_price, filing_id,
    known.year || '-Q' || known.quarter AS period, roe_pct, npa_ratio_pct, capital_ratio_pct
FROM clean_prices AS price
LEFT JOIN (
    SELECT * REPLACE (
        least(greatest(npa_ratio_pct, 0), 15) AS npa_ratio_pct,
        least(greatest(capital_ratio_pct, 8), 25) AS capital_ratio_pct)
    FROM complete_statements) AS known
    ON known.bank = price.bank AND epoch_us(received_at) < epoch_us(trade_date::TIMESTAMP)
QUALIFY row_number() OVER (PARTITION BY price.bank, trade_date
    ORDER BY known.year DESC, known.quarter DESC, received_at DESC, filing_id DESC) = 1
