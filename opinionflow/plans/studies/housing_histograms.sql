-- uses: housing_tax_contrast
WITH points AS (
    SELECT * FROM housing_values
    WHERE value IS NOT NULL AND measure IN (SELECT measure FROM housing_tax_contrast WHERE is_top)
), ranges AS (
    SELECT measure, min(value) AS lo, max(value) AS hi, unnest([true, false]) AS high_tax FROM points GROUP BY measure
), binned AS (
    SELECT
        measure,
        high_tax,
        if(hi = lo, 19, least(floor((value - lo) * 20 / (hi - lo)), 19)) AS bin_no,
        count(*) AS found
    FROM points
    JOIN ranges USING (measure, high_tax)
    GROUP BY ALL
)
SELECT
    measure,
    high_tax,
    bin_no::INT AS bin_no,
    lo + bin_no * ((hi - lo) / 20) AS bin_start,
    (hi - lo) / 20 AS bin_width,
    coalesce(found, 0) AS row_count
FROM (SELECT *, unnest(range(20)) AS bin_no FROM ranges)
LEFT JOIN binned USING (measure, high_tax, bin_no)
