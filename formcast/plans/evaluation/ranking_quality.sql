-- The ROC area through the rank sum of the home wins, with tied forecasts sharing their mean rank.
-- uses: live_game_scores
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY season ORDER BY p) + (count(*) OVER (PARTITION BY season, p) - 1) / 2 AS place
    FROM (SELECT season, home_win, round(p_home, 9) AS p FROM live_game_scores)
)
SELECT season, count(*) AS n_games, count(*) FILTER (home_win = 1) AS n_home_wins,
       (sum(place * home_win) - n_home_wins * (n_home_wins + 1) / 2)
           / nullif(n_home_wins * (n_games - n_home_wins), 0) AS auc,
       avg(((p >= 0.5) = (home_win = 1))::DOUBLE) AS accuracy
FROM ranked
GROUP BY season
