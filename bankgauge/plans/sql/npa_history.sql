-- uses: financial_kpis
SELECT *, min(if(npa_ratio_pct = peak_npa_pct, period, NULL)) OVER (PARTITION BY bank)
        AS peak_period,
    period = peak_period AS is_peak
FROM (
    SELECT bank, year || '-Q' || quarter AS period, npa_ratio_pct, npa_health, npa_trend,
        max(npa_ratio_pct) OVER (PARTITION BY bank) AS peak_npa_pct
    FROM financial_kpis)
