-- uses: clean_financials
WITH filings AS (SELECT bank, year * 4 + quarter - 1 AS filed FROM clean_financials)
SELECT bank, last_day(make_date(due // 4, due % 4 * 3 + 3, 1)) AS quarter_end,
    due // 4 || '-Q' || (due % 4 + 1) AS period, due = max(filed) AS is_filed,
    max(filed) // 4 || '-Q' || (max(filed) % 4 + 1) AS last_filed_period,
    (due - max(filed))::INT AS quarters_behind
FROM (SELECT bank, unnest(range(min(filed), 2025 * 4)) AS due FROM filings GROUP BY bank)
JOIN filings USING (bank)
WHERE filed <= due
GROUP BY bank, due
