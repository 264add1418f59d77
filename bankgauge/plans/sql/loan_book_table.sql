-- uses: loan_kpis
SELECT *,
    CASE WHEN npa_rate_pct < 2 THEN 'green' WHEN npa_rate_pct < 4 THEN 'amber'
        ELSE 'red' END AS npa_colour,
    CASE portfolio_health WHEN 'Healthy' THEN 'green' WHEN 'Watch' THEN 'amber'
        ELSE 'red' END AS health_colour
FROM loan_kpis
