-- uses: scenario_validation
-- The shocks of the scenarios that passed validation.
SELECT * FROM stress_shocks
WHERE shock_id IN (SELECT shock_id FROM scenario_validation WHERE scenario_accepted)
