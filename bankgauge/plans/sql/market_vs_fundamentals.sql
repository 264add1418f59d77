-- uses: stock_performance, clean_financials, clean_loans
SELECT bank, year, sharpe_ratio, annual_return_pct, max_drawdown_pct,
    coalesce(quarters, 0) AS filed_quarters, revenue_bn, net_income_bn, avg_npa_pct,
    coalesce(loans, 0) AS loans_issued, coalesce(lent, 0) / 1e6 AS issued_mn
FROM stock_performance
LEFT JOIN (
    SELECT bank, year, count(*) AS quarters,
        round_even(round(sum(revenue_bn) * 1000, 6), 0) / 1000 AS revenue_bn,
        round_even(round(sum(net_income_bn) * 1000, 6), 0) / 1000 AS net_income_bn,
        avg(npa_ratio_pct) AS avg_npa_pct
    FROM clean_financials
    GROUP BY bank, year) USING (bank, year)
LEFT JOIN (
    SELECT bank, issue_year AS year, count(*) AS loans, fsum(amount) AS lent
    FROM clean_loans
    GROUP BY bank, issue_year) USING (bank, year)
