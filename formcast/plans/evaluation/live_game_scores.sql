-- The training games with all their columns and the probabilities of the bundle in use.
-- uses: labelled_games, game_scores
SELECT g.*, p_raw, p_home
FROM labelled_games AS g
JOIN game_scores USING (season, week, home_team, away_team)
WHERE bundle = 'live'
