-- uses: housing_values
SELECT
    measure,
    median_tax,
    count(*) FILTER (high_tax) AS high_rows,
    count(*) FILTER (NOT high_tax) AS low_rows,
    avg(value) FILTER (high_tax) AS high_mean,
    avg(value) FILTER (NOT high_tax) AS low_mean,
    abs(high_mean - low_mean) AS difference,
    row_number() OVER (ORDER BY difference DESC NULLS LAST, measure)::INT AS difference_rank,
    difference_rank <= 4 AS is_top
FROM housing_values
GROUP BY measure, median_tax
