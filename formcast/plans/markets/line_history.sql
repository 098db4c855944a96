-- uses: priced_updates
WITH marked AS (
    SELECT *, [spread, home_odds, away_odds] IS DISTINCT FROM lag([spread, home_odds, away_odds]) OVER feed AS moved
    FROM priced_updates
    WHERE change_type <> 'delete'
    WINDOW feed AS (PARTITION BY season, week, home_team, away_team ORDER BY published_at, update_id)
), numbered AS (
    SELECT *, sum(moved::INTEGER) OVER (
                  PARTITION BY season, week, home_team, away_team ORDER BY published_at, update_id
              )::BIGINT AS version_no
    FROM marked
), versions AS (
    SELECT season, week, home_team, away_team, version_no,
           spread AS spread_line, home_odds AS home_moneyline, away_odds AS away_moneyline,
           count(*) AS n_updates, min(published_at) AS valid_from
    FROM numbered
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY season, week, home_team, away_team ORDER BY version_no) AS valid_to
FROM versions
