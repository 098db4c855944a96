-- uses: live_game_scores, temporal_split
SELECT stage, least(floor(10 * p), 9)::INTEGER AS bin_no,
       count(*) AS n_games, avg(p) AS mean_prob, avg(home_win) AS win_rate
FROM (SELECT *, unnest(['raw', 'calibrated']) AS stage, unnest([p_raw, p_home]) AS p FROM live_game_scores)
JOIN temporal_split USING (season, week, home_team, away_team, home_win)
WHERE split = 'val'
GROUP BY ALL
