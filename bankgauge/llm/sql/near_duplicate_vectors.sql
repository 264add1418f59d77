-- Every pair is compared here. The job may miss about one in a hundred of those just at 0.93.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector, row_number() OVER () AS row_no
    FROM embeddings
), usable AS MATERIALIZED (
    SELECT * FROM numbered
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector)
      AND len([x FOR x IN vector IF x <> 0]) > 0
), links AS MATERIALIZED (
    SELECT a.row_no AS one, b.row_no AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector)
    WHERE a.row_no <> b.row_no AND list_cosine_similarity(a.vector, b.vector) >= 0.93
), reach(row_no, reached) AS (
    SELECT row_no, vec_id FROM numbered
    UNION
    SELECT other, reached FROM reach JOIN links ON one = row_no
), classes AS (
    SELECT row_no, min(reached) AS component_id FROM reach GROUP BY ALL
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = n.row_no) AS n_links, component_id,
       vec_id IS NOT DISTINCT FROM component_id AS kept
FROM numbered n JOIN classes USING (row_no)
