-- uses: clean_loans
SELECT bank, count(*) AS loan_count, fsum(pow(amount / book::DOUBLE, 2)) AS loan_hhi,
    count(*) FILTER (2 * running < book) + 1 AS loans_for_half,
    fsum(amount / book::DOUBLE * region / book::DOUBLE) AS region_hhi
FROM (
    SELECT bank, amount, sum(amount::DECIMAL(30, 6)) OVER (PARTITION BY bank) AS book,
        sum(amount::DECIMAL(30, 6)) OVER (PARTITION BY bank ORDER BY amount DESC, loan_id)
            AS running,
        sum(amount) OVER (PARTITION BY bank, loan_region) AS region
    FROM clean_loans
    WHERE bank IS NOT NULL)
GROUP BY bank
