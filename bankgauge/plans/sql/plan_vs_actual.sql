-- uses: growth_plan, clean_financials
SELECT plan_id, bank, plan_name, year, count(*) AS matched_quarters,
    round_even(round(sum(planned.revenue_bn) * 1000, 6), 0) / 1000 AS planned_revenue_bn,
    round_even(round(sum(actual.revenue_bn) * 1000, 6), 0) / 1000 AS actual_revenue_bn,
    round_even(round(sum(planned.net_income_bn) * 1000, 6), 0) / 1000 AS planned_income_bn,
    round_even(round(sum(actual.net_income_bn) * 1000, 6), 0) / 1000 AS actual_income_bn,
    100 * actual_revenue_bn / planned_revenue_bn AS revenue_attainment_pct
FROM growth_plan AS planned
JOIN clean_financials AS actual USING (bank, year, quarter)
GROUP BY plan_id, bank, plan_name, year
