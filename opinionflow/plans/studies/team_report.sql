-- uses: team_rosters
SELECT
    team,
    count(change_id) AS player_count,
    coalesce(avg(if(isnan(avg_rating), NULL, avg_rating)), 0) AS mean_rating,
    first(player_name ORDER BY goals DESC, player_no) FILTER (goals IS NOT NULL) AS top_scorer,
    max(goals) AS top_goals,
    coalesce(bool_or(goals > 0), false) AS has_scored,
    coalesce(list(player_name ORDER BY player_no) FILTER (field_position = 'forward' AND player_name IS NOT NULL), [])
        AS forwards
FROM (SELECT DISTINCT team FROM roster_log)
LEFT JOIN team_rosters USING (team)
GROUP BY team
