-- uses: bank_scorecard
SELECT overall_rating, count(*) AS bank_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM bank_scorecard
GROUP BY overall_rating
