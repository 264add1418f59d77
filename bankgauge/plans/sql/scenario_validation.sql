WITH checked AS (
    SELECT *,
        CASE WHEN scenario IS NULL OR shocked_metric IS NULL OR start_date IS NULL
                OR end_date IS NULL OR isfinite(shock_size) IS NOT true THEN 'incomplete'
            WHEN shocked_metric NOT IN ('daily_return', 'net_income_bn', 'npa_ratio_pct')
                THEN 'unknown_metric'
            WHEN end_date < start_date THEN 'reversed' END AS defect
    FROM stress_shocks)
SELECT *, bool_and(finding = 'ok') OVER (PARTITION BY scenario) AS scenario_accepted
FROM (
    SELECT shock_id, scenario,
        coalesce(defect, if(EXISTS (
            SELECT 1 FROM checked AS other
            WHERE other.scenario = shock.scenario AND other.shocked_metric = shock.shocked_metric
                AND other.shock_id <> shock.shock_id AND other.defect IS NULL
                AND other.start_date <= shock.end_date AND shock.start_date <= other.end_date
        ), 'overlap', 'ok')) AS finding
    FROM checked AS shock)
