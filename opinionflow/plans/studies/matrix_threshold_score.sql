WITH sides AS (
    SELECT * FROM matrix_rows WHERE side IN ('a', 'b')
), checked AS (
    SELECT
        pair_id,
        CASE
            WHEN count(*) <> 2 * count(DISTINCT row_no) OR count(DISTINCT len(cells)) > 1 OR min(len(cells)) = 0
                THEN 'bad_shape'
            WHEN bool_or(list_count(cells) < len(cells)) THEN 'null_cell'
            WHEN sum(list_sum(cells)) FILTER (side = 'b') = 0 THEN 'zero_sum'
            ELSE 'ok'
        END AS status
    FROM sides
    GROUP BY pair_id
), row_means AS (
    SELECT pair_id, row_no, count(*) AS width, sum(b) AS b_sum, avg(if(a > 5, abs(a::BIGINT - b), 1)) AS mean
    FROM (
        SELECT pair_id, row_no, unnest(one.cells) AS a, unnest(two.cells) AS b
        FROM sides one
        JOIN sides two USING (pair_id, row_no)
        JOIN checked USING (pair_id)
        WHERE one.side = 'a' AND two.side = 'b' AND status = 'ok'
    )
    GROUP BY ALL
), scores AS (
    SELECT
        pair_id,
        count(*) AS row_count,
        max(width)::INT AS column_count,
        sum(b_sum)::BIGINT AS b_sum,
        sum(mean) * 100 / sum(b_sum) AS score
    FROM row_means
    GROUP BY pair_id
)
SELECT pair_id, coalesce(status, 'bad_shape') AS status, row_count, column_count, b_sum, score
FROM (SELECT DISTINCT pair_id FROM matrix_rows)
LEFT JOIN checked USING (pair_id)
LEFT JOIN scores USING (pair_id)
