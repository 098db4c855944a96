-- uses: labelled_games, score_upcoming_games
WITH RECURSIVE open_games AS (
    SELECT *, row_number() OVER (PARTITION BY team ORDER BY chance) AS step
    FROM (SELECT unnest([home_team, away_team]) AS team, unnest([p_home, 1 - p_home]) AS chance
          FROM score_upcoming_games WHERE game_type = 'REG' AND home_team <> away_team)
), records AS (
    SELECT team, (count(*) FILTER (won))::INTEGER AS wins_so_far, count(chance)::INTEGER AS n_open
    FROM (SELECT unnest([home_team, away_team]) AS team,
                 unnest([home_score > away_score, away_score > home_score]) AS won
          FROM labelled_games WHERE season = 2025 AND home_team <> away_team
          UNION ALL BY NAME
          SELECT team, chance FROM open_games)
    GROUP BY team
), totals AS (
    SELECT team, 0::BIGINT AS step, wins_so_far AS wins, 1::DOUBLE AS prob FROM records
    UNION ALL
    SELECT t.team, g.step, t.wins + won, sum(t.prob * if(won = 1, chance, 1 - chance))
    FROM totals AS t
    JOIN open_games AS g ON g.team = t.team AND g.step = t.step + 1
    JOIN (VALUES (0), (1)) AS outcomes(won) ON true
    GROUP BY ALL
)
SELECT team, wins AS final_wins, wins_so_far, n_open, prob
FROM totals
JOIN records USING (team)
WHERE step = n_open
