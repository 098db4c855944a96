-- uses: downloaded_lines
SELECT wholes['season'] AS season, wholes['week'] AS week,
       texts['home_team'] AS home_team, texts['away_team'] AS away_team, texts['game_type'] AS game_type,
       numbers['home_score'] AS home_score, numbers['away_score'] AS away_score,
       wholes['home_rest'] AS home_rest, wholes['away_rest'] AS away_rest, wholes['div_game'] AS div_game,
       numbers['spread_line'] AS spread_line,
       numbers[list_filter(['home_moneyline', 'home_ml', 'moneyline_home', 'home_money_line'],
                           lambda name: map_contains(numbers, name))[1]] AS home_moneyline,
       numbers[list_filter(['away_moneyline', 'away_ml', 'moneyline_away', 'away_money_line'],
                           lambda name: map_contains(numbers, name))[1]] AS away_moneyline,
       file_id
FROM downloaded_lines
WHERE dataset = 'schedules' AND season IS NOT NULL AND week IS NOT NULL
  AND home_team IS NOT NULL AND away_team IS NOT NULL AND game_type IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY season, week, home_team, away_team ORDER BY fetched_at DESC, file_id DESC, line_no DESC
) = 1
