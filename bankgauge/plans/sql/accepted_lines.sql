-- uses: split_lines
-- The lines whose fields all fit their feed's types: text, date, whole number or number.
SELECT line_id, feed, field
FROM (
    SELECT *,
        CASE feed WHEN 'prices' THEN 'dttnnnnwn' WHEN 'financials' THEN 'tdtnnnnnnn'
            WHEN 'loans' THEN 'ttnndwtt' END AS kinds
    FROM split_lines)
WHERE NOT is_skipped AND len(field) = len(kinds) AND list_bool_and([
    text IS NULL OR CASE kinds[place]
        WHEN 'd' THEN regexp_full_match(text, '\d{4}-\d{2}-\d{2}')
            AND try_cast(text AS DATE) IS NOT NULL
        WHEN 'w' THEN regexp_full_match(text, '[-+]?\d+')
        WHEN 'n' THEN regexp_full_match(text, 'NaN|[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?')
        ELSE true END
    FOR text, place IN field])
