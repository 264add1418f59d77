-- uses: clean_loans
-- The yield is found by halving the range of plausible rates fifty times.
WITH RECURSIVE terms AS (
    SELECT bank, tenor_years * 12 AS months, count(*) AS loans, fsum(amount) AS lent,
        fsum(amount * interest_rate / 1200 / (1 - pow(1 + interest_rate / 1200, -12 * tenor_years)))
            AS payment
    FROM clean_loans
    WHERE bank IS NOT NULL AND tenor_years BETWEEN 1 AND 30
    GROUP BY bank, tenor_years),
guesses AS (
    SELECT DISTINCT bank, 0 AS step, 13::DOUBLE AS rate FROM terms
    UNION ALL
    SELECT bank, step + 1,
        rate + 6 / pow(2, step)
            * sign(sum(payment * (1 - pow(1 + rate / 1200, -months)) / (rate / 1200)) - sum(lent))
    FROM guesses
    JOIN terms USING (bank)
    WHERE step < 50
    GROUP BY bank, step, rate)
SELECT bank, sum(loans)::BIGINT AS loan_count, sum(payment) AS monthly_payments, rate AS yield_pct
FROM guesses
JOIN terms USING (bank)
WHERE step = 50
GROUP BY bank, rate
