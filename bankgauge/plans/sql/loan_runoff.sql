-- uses: clean_loans
-- Every single payment is listed. A balance is what the payments still to come are worth.
WITH terms AS (
    SELECT loan_id, bank, issue_date, interest_rate / 1200 AS rate, 12 * tenor_years AS months,
        amount * rate / (1 - pow(1 + rate, -months)) AS payment
    FROM clean_loans
    WHERE bank IS NOT NULL AND tenor_years BETWEEN 1 AND 30 AND issue_year <= 2024),
payments AS (
    SELECT loan_id, bank, payment, year(issue_date + to_months(number::INT))::INT AS year,
        payment * (1 - pow(1 + rate, number - 1 - months)) AS interest,
        payment * (1 - pow(1 + rate, number - months)) / rate AS balance
    FROM (SELECT *, unnest(generate_series(1, months)) AS number FROM terms)),
years AS (
    SELECT bank, year, sum(interest) AS interest, sum(payment - interest) AS principal,
        min(balance) AS balance
    FROM payments
    WHERE year > 2024
    GROUP BY loan_id, bank, year)
SELECT bank, year, count(*) AS paying_loans, fsum(interest) / 1e6 AS interest_mn,
    fsum(principal) / 1e6 AS principal_mn, fsum(balance) / 1e6 AS closing_balance_mn
FROM years
GROUP BY bank, year
