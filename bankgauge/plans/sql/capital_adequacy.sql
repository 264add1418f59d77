-- uses: bank_scorecard
SELECT bank, capital_ratio_pct, 10.5::DOUBLE AS minimum_pct, capital_ratio_pct - 10.5 AS buffer_pct,
    basel_status,
    CASE WHEN capital_ratio_pct >= 15 THEN 'Well above minimum — strong capital position'
        WHEN capital_ratio_pct >= 12 THEN 'Above minimum — adequate buffer maintained'
        ELSE 'Meets minimum — limited buffer, monitor closely' END AS assessment,
    CASE WHEN capital_ratio_pct >= 15 THEN 'green' WHEN capital_ratio_pct >= 10 THEN 'amber'
        ELSE 'red' END AS capital_colour,
    CASE WHEN buffer_pct >= 4 THEN 'green' WHEN buffer_pct >= 0 THEN 'amber'
        ELSE 'red' END AS buffer_colour,
    CASE basel_status WHEN 'Well Capitalised' THEN 'green'
        WHEN 'Adequately Capitalised' THEN 'amber' ELSE 'red' END AS status_colour
FROM bank_scorecard
