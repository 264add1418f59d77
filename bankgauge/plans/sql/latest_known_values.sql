WITH reported AS (
    SELECT bank, year(report_date) || '-Q' || quarter(report_date) AS period,
        row_number() OVER (PARTITION BY bank
            ORDER BY date_trunc('quarter', report_date) DESC, received_at DESC, filing_id DESC
        ) AS age,
        [if(isfinite(figure), figure, NULL) FOR figure IN [revenue_bn, operating_cost_bn,
            net_income_bn, cost_to_income, npa_ratio_pct, roe_pct, capital_ratio_pct]] AS figures
    FROM raw_financials
    WHERE bank IS NOT NULL AND report_date IS NOT NULL)
SELECT bank, arg_min(period, age) AS latest_period, arg_min(figures[1], age) AS revenue_bn,
    arg_min(figures[2], age) AS operating_cost_bn, arg_min(figures[3], age) AS net_income_bn,
    arg_min(figures[4], age) AS cost_to_income, arg_min(figures[5], age) AS npa_ratio_pct,
    arg_min(figures[6], age) AS roe_pct, arg_min(figures[7], age) AS capital_ratio_pct,
    list_count(arg_min(figures, age)) < list_count([revenue_bn, operating_cost_bn, net_income_bn,
        cost_to_income, npa_ratio_pct, roe_pct, capital_ratio_pct]) AS is_mixed
FROM reported
GROUP BY bank
