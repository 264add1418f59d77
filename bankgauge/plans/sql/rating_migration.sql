-- uses: scorecard_history
SELECT *, 100 * move_count / sum(move_count) OVER (PARTITION BY year, from_rating) AS share_pct
FROM (
    SELECT later.year, earlier.overall_rating AS from_rating, later.overall_rating AS to_rating,
        count(*) AS move_count
    FROM scorecard_history AS earlier
    JOIN scorecard_history AS later ON later.bank = earlier.bank
        AND later.year * 4 + later.quarter = earlier.year * 4 + earlier.quarter + 1
    GROUP BY ALL)
