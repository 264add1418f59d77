-- Each delivered line cut into its unquoted fields, which are null if its quoting is broken.
SELECT * EXCLUDE (pieces),
    CASE WHEN array_to_string(pieces, ',') = line_text THEN [
        nullif(if(prefix(piece, '"'), replace(piece[2:-2], '""', '"'), piece), '')
        FOR piece IN pieces] END AS field
FROM (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS pieces,
        CASE feed WHEN 'prices' THEN 'Date,Bank,' WHEN 'financials' THEN 'Quarter,Date,'
            WHEN 'loans' THEN 'Bank,Loan_Type,' END AS header_start,
        header_start IS NOT NULL
            AND (coalesce(line_text, '') = '' OR prefix(line_text, header_start)) AS is_skipped
    FROM csv_lines)
