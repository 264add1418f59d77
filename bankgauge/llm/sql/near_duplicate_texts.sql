WITH RECURSIVE worded AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS row_no,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_no,
           unnest([array_to_string(words[i:i + 3], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 3, 1))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT row_no, count(*) AS size FROM shingles GROUP BY ALL
), common AS (
    SELECT a.row_no AS one, b.row_no AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.row_no <> b.row_no
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM common JOIN sizes a ON a.row_no = one JOIN sizes b ON b.row_no = other
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)
), reach(row_no, reached) AS (
    SELECT row_no, doc_id FROM worded
    UNION
    SELECT other, reached FROM reach JOIN links ON one = row_no
)
SELECT doc_id, coalesce(size, 0) AS n_shingles,
       (SELECT min(reached) FROM reach WHERE reach.row_no = w.row_no) AS component_id,
       (SELECT count(*) FROM links WHERE one = w.row_no) AS n_links
FROM worded w LEFT JOIN sizes USING (row_no)
