-- Every feature value of every training game, with the game's label and split.
-- uses: game_feature_values, temporal_split
SELECT * FROM game_feature_values JOIN temporal_split USING (season, week, home_team, away_team)
