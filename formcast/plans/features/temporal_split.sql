-- uses: labelled_games, ordered_split
SELECT season, week, home_team, away_team, home_win,
       CASE WHEN min(season) OVER () = max(season) OVER () THEN split
            WHEN season = max(season) OVER () THEN 'val'
            ELSE 'train' END AS split
FROM labelled_games
JOIN ordered_split USING (season, week, home_team, away_team)
