-- uses: metric_series
-- The quadratic through each series up to each of its rows: the normal equations by Cramer's rule.
SELECT bank, metric, quarter_number, actual, n, is_last,
    CASE n WHEN 1 THEN y0 WHEN 2 THEN y0 - y1
        ELSE (c00 * y0 + c01 * y1 + c02 * y2) / determinant END AS intercept,
    CASE n WHEN 1 THEN 0 WHEN 2 THEN 2 * y1 - y0
        ELSE (c01 * y0 + c11 * y1 + c12 * y2) / determinant END AS slope,
    CASE WHEN n <= 2 THEN 0 ELSE (c02 * y0 + c12 * y1 + c22 * y2) / determinant END AS curvature
FROM (
    SELECT *, t2 * t4 - t3 * t3 AS c00, t2 * t3 - t1 * t4 AS c01, t1 * t3 - t2 * t2 AS c02,
        n * t4 - t2 * t2 AS c11, t1 * t2 - n * t3 AS c12, n * t2 - t1 * t1 AS c22,
        n * c00 + t1 * c01 + t2 * c02 AS determinant
    FROM (
        SELECT *, t + 1 AS n, lead(t) OVER so_far IS NULL AS is_last,
            sum(t) OVER so_far AS t1, sum(t * t) OVER so_far AS t2,
            sum(t * t * t) OVER so_far AS t3, sum(t * t * t * t) OVER so_far AS t4,
            sum(actual) OVER so_far AS y0, sum(actual * t) OVER so_far AS y1,
            sum(actual * t * t) OVER so_far AS y2
        FROM metric_series
        WINDOW so_far AS (PARTITION BY bank, metric ORDER BY t)))
