-- One row per cell of the raw view, with its value as text.
-- uses: raw_review_view
SELECT row_id, column_name, cell.value, cell.is_string
FROM (
    SELECT review_id AS row_id, {'value': COLUMNS(*)::VARCHAR, 'is_string': typeof(COLUMNS(*)) = 'VARCHAR'}
    FROM raw_review_view
)
UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
