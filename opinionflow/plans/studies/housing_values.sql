-- One row per housing record and measure, with the record's tax group.
-- uses: read_housing_files
SELECT median_tax, high_tax, measure, value
FROM (
    SELECT *, median(tax) OVER () AS median_tax, coalesce(tax > median_tax, false) AS high_tax FROM read_housing_files
)
UNPIVOT INCLUDE NULLS (
    value FOR measure IN (crim, zn, indus, chas, nox, rm, age, dis, rad, tax, ptratio, b, lstat, medv)
)
