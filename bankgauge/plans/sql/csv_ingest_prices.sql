-- uses: accepted_lines
SELECT line_id, field[1]::DATE AS trade_date, field[2] AS bank, field[3] AS ticker,
    nullif(field[4], 'NaN')::DOUBLE AS open_price, nullif(field[5], 'NaN')::DOUBLE AS high_price,
    nullif(field[6], 'NaN')::DOUBLE AS low_price, nullif(field[7], 'NaN')::DOUBLE AS close_price,
    field[8]::BIGINT AS volume, nullif(field[9], 'NaN')::DOUBLE AS daily_return
FROM accepted_lines
WHERE feed = 'prices'
