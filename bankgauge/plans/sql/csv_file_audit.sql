-- uses: split_lines, accepted_lines
SELECT feed, file_name, count(*) AS total_lines, count(*) FILTER (is_skipped) AS skipped_lines,
    count(*) FILTER (is_accepted) AS accepted_lines,
    count(*) FILTER (NOT is_skipped AND NOT is_accepted) AS rejected_lines,
    min(line_no) FILTER (NOT is_skipped AND NOT is_accepted) AS first_rejected_line
FROM (SELECT *, line_id IN (SELECT line_id FROM accepted_lines) AS is_accepted FROM split_lines)
GROUP BY feed, file_name
