-- Per match and team: players, kills, deaths, damage, and share of the match's kills.
WITH t AS (
  SELECT match_id, team_id, COUNT(DISTINCT player_id) AS players,
         COALESCE(SUM(kills), 0) AS kills, COALESCE(SUM(deaths), 0) AS deaths,
         COALESCE(SUM(damage_dealt), 0) AS damage_dealt, COALESCE(SUM(damage_taken), 0) AS damage_taken
  FROM raw_events WHERE match_id IS NOT NULL AND team_id IS NOT NULL GROUP BY 1, 2
)
SELECT *, CASE WHEN SUM(kills) OVER (PARTITION BY match_id) <> 0
               THEN kills / SUM(kills) OVER (PARTITION BY match_id) END AS kill_share
FROM t
