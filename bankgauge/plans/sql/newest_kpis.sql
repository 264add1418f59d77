-- uses: financial_kpis
-- Each bank's most recent quarter.
SELECT *, year || '-Q' || quarter AS period
FROM financial_kpis
QUALIFY row_number() OVER (PARTITION BY bank ORDER BY year DESC, quarter DESC) = 1
