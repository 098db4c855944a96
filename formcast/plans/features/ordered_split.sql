-- uses: labelled_games
SELECT season, week, home_team, away_team,
       row_number() OVER (ORDER BY season, week, home_team, away_team) AS row_no,
       CASE WHEN 5 * row_no <= 4 * count(*) OVER () THEN 'train' ELSE 'val' END AS split
FROM labelled_games
