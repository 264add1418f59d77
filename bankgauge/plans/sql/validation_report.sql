-- uses: stock_summary, latest_quarter_summary, loan_summary, loan_type_summary
SELECT section, summary_rows, coalesce(total, 0)::BIGINT AS covered, expected,
    covered = expected AS is_complete
FROM (
    SELECT 'stock_summary' AS section, count(*) AS summary_rows, sum(trading_days) AS total,
        (SELECT count(*) FROM clean_prices) AS expected
    FROM stock_summary
    UNION ALL
    SELECT 'latest_quarter_summary', count(*), count(*),
        (SELECT count(DISTINCT bank) FROM clean_financials)
    FROM latest_quarter_summary
    UNION ALL
    SELECT 'loan_summary', count(*), sum(total_loans), (SELECT count(*) FROM clean_loans)
    FROM loan_summary
    UNION ALL
    SELECT 'loan_type_summary', count(*), sum(loan_count), (SELECT count(*) FROM clean_loans)
    FROM loan_type_summary)
