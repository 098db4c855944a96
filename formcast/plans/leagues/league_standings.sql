WITH results AS (
    SELECT league, season, unnest([home_team, away_team]) AS team, unnest([away_team, home_team]) AS opponent,
           unnest([home_score - away_score, away_score - home_score]) AS margin
    FROM (SELECT DISTINCT * FROM schedules)
    WHERE game_type = 'REG' AND isfinite(home_score) AND isfinite(away_score) AND home_team <> away_team
), records AS (
    SELECT league, season, team, count(*) FILTER (margin > 0) AS n_wins, count(*) FILTER (margin < 0) AS n_losses,
           count(*) FILTER (margin = 0) AS n_ties, sum(margin) AS point_diff,
           (n_wins + n_ties / 2) / count(*) AS win_share
    FROM results
    GROUP BY league, season, team
), opposition AS (
    SELECT g.league, g.season, g.team, avg(o.win_share) AS opponent_win_share
    FROM results AS g
    JOIN records AS o ON o.league = g.league AND o.season = g.season AND o.team = g.opponent
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY league, season ORDER BY win_share DESC, point_diff DESC, team) AS league_rank
FROM records
JOIN opposition USING (league, season, team)
