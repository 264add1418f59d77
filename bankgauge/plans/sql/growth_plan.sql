SELECT plan_id, bank, plan_name, (2019 + step // 4)::INT AS year, (step % 4 + 1)::INT AS quarter,
    round_even(round(greatest(revenue, 0.1) * 1000, 6), 0) / 1000 AS revenue_bn,
    round_even(round(revenue * cost_ratio * 1000, 6), 0) / 1000 AS operating_cost_bn,
    round_even(round((revenue - revenue * cost_ratio) * retention_ratio * 1000, 6), 0) / 1000
        AS net_income_bn,
    round_even(round(greatest(100 * npa_base, 0.5) * 1000, 6), 0) / 1000 AS npa_ratio_pct
FROM (
    SELECT *, base_revenue_bn * pow(1 + growth_rate, step / 4) AS revenue
    FROM (
        SELECT *, unnest(range(24)) AS step
        FROM plan_assumptions
        WHERE isfinite(base_revenue_bn) AND isfinite(growth_rate) AND isfinite(cost_ratio)
            AND isfinite(retention_ratio) AND isfinite(npa_base) AND growth_rate > -1))
