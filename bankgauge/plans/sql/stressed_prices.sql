-- uses: clean_prices, accepted_shocks
WITH shocks AS (SELECT * FROM accepted_shocks WHERE shocked_metric = 'daily_return'),
days AS (
    SELECT *, first(close_price) OVER in_order AS first_close,
        row_number() OVER in_order = 1 AS is_first
    FROM clean_prices
    WINDOW in_order AS (PARTITION BY bank ORDER BY trade_date)),
shocked AS (
    SELECT copies.*, coalesce(daily_return, 0) AS base_return,
        base_return + coalesce(shock_size, 0) AS stressed_return
    FROM (SELECT *, unnest((SELECT list(DISTINCT scenario) FROM shocks)) AS scenario FROM days)
        AS copies
    LEFT JOIN shocks
        ON shocks.scenario = copies.scenario AND trade_date BETWEEN start_date AND end_date)
SELECT scenario, bank, trade_date, stressed_return,
    first_close * product(if(is_first, 1, 1 + base_return)) OVER so_far AS base_price,
    first_close * product(if(is_first, 1, 1 + stressed_return)) OVER so_far AS stressed_price
FROM shocked
WINDOW so_far AS (PARTITION BY scenario, bank ORDER BY trade_date)
