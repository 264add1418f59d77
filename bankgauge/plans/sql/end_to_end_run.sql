-- uses: clean_prices, clean_financials, clean_loans, financial_kpis, stock_performance
-- uses: loan_kpis, loan_type_kpis, bank_scorecard, quarterly_forecasts
SELECT 'stock_prices' AS table_name, 'clean' AS stage, count(*) AS row_count,
    count(DISTINCT bank) AS bank_count
FROM clean_prices
UNION ALL
SELECT 'quarterly_financials', 'clean', count(*), count(DISTINCT bank) FROM clean_financials
UNION ALL
SELECT 'loan_portfolio', 'clean', count(*), count(DISTINCT bank) FROM clean_loans
UNION ALL
SELECT 'kpi_financials', 'kpi', count(*), count(DISTINCT bank) FROM financial_kpis
UNION ALL
SELECT 'kpi_stock_performance', 'kpi', count(*), count(DISTINCT bank) FROM stock_performance
UNION ALL
SELECT 'kpi_loan_summary', 'kpi', count(*), count(DISTINCT bank) FROM loan_kpis
UNION ALL
SELECT 'kpi_loan_by_type', 'kpi', count(*), count(DISTINCT bank) FROM loan_type_kpis
UNION ALL
SELECT 'bank_scorecard', 'kpi', count(*), count(DISTINCT bank) FROM bank_scorecard
UNION ALL
SELECT 'forecasts', 'forecast', count(*), count(DISTINCT bank) FROM quarterly_forecasts
