WITH lines AS (
    SELECT file_name, unnest(found) AS line, generate_subscripts(found, 1) AS line_no
    FROM (
        SELECT file_name, regexp_split_to_array(decode(content), '\r?\n') AS found
        FROM raw_files
        WHERE file_name GLOB 'housing_*.txt'
    )
), numbers AS (
    SELECT
        file_name,
        row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS place,
        list_transform(
            regexp_extract_all(line, '[^ \t]+'),
            lambda field: if(
                regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'),
                try_cast(field AS DOUBLE),
                NULL
            )
        ) AS f
    FROM lines
    WHERE line_no > 22 AND regexp_matches(line, '[^\t-\r\x{85}\p{Z}]')
)
SELECT
    one.file_name,
    two.place // 2 AS record_no,
    one.f[1] AS crim, one.f[2] AS zn, one.f[3] AS indus, one.f[4] AS chas, one.f[5] AS nox, one.f[6] AS rm,
    one.f[7] AS age, one.f[8] AS dis, one.f[9] AS rad, one.f[10] AS tax, one.f[11] AS ptratio,
    two.f[1] AS b, two.f[2] AS lstat, two.f[3] AS medv
FROM numbers one
JOIN numbers two ON two.file_name = one.file_name AND two.place = one.place + 1
WHERE one.place % 2 = 1
