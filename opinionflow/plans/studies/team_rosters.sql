SELECT
    change_id,
    team,
    row_number() OVER (PARTITION BY team ORDER BY change_id) AS player_no,
    player_name, field_position, age, avg_rating, goals, assists,
    CASE
        WHEN avg_rating IS NULL OR isnan(avg_rating) THEN NULL
        WHEN avg_rating >= 8.5 THEN 'legendary'
        WHEN avg_rating >= 7 THEN 'good'
        ELSE 'bad'
    END AS rating_label
FROM (SELECT DISTINCT * FROM roster_log WHERE change_type = 'add') added
WHERE NOT EXISTS (
    SELECT 1 FROM roster_log later
    WHERE later.change_type = 'remove'
        AND later.team = added.team
        AND later.player_name IS NOT DISTINCT FROM added.player_name
        AND later.change_id > added.change_id
)
