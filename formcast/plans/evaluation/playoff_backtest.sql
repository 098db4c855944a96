-- uses: team_strengths
WITH semifinals AS (
    SELECT *
    FROM (SELECT DISTINCT season, week, home_team, away_team, unnest([home_team, away_team]) AS team
          FROM schedules WHERE game_type = 'SF')
    QUALIFY count(*) OVER (PARTITION BY season, team) = 1
), finals AS (
    SELECT DISTINCT f.season, f.week, f.home_team, f.away_team,
           if(home_score > away_score, f.home_team, f.away_team) AS champion,
           [h.home_team, h.away_team, a.home_team, a.away_team] AS seats
    FROM schedules AS f
    JOIN semifinals AS h ON h.season = f.season AND h.team = f.home_team
    JOIN semifinals AS a ON a.season = f.season AND a.team = f.away_team
    WHERE game_type = 'FINAL' AND home_score <> away_score AND NOT isnan(home_score) AND NOT isnan(away_score)
      AND len(list_distinct(seats)) = 4
), chances AS (
    SELECT f.*,
           list(1 / (1 + exp(-(h.intercept + h.slope * list_avg(list_transform(h.strength, lambda own, k:
               1 / (1 + exp(-(h.base[k] + home_field * h.venue[k] + own - a.strength[k])))))))) ORDER BY game) AS p
    FROM finals AS f
    JOIN (VALUES (1, 1, 2, 1), (2, 3, 4, 1), (3, 1, 3, 0), (4, 1, 4, 0), (5, 2, 3, 0), (6, 2, 4, 0))
        AS games(game, home_seat, away_seat, home_field) ON true
    JOIN team_strengths AS h ON h.season = f.season AND h.team = seats[home_seat]
    JOIN team_strengths AS a ON a.season = f.season AND a.team = seats[away_seat]
    GROUP BY ALL
    HAVING count(*) = 6
), odds AS (
    SELECT *, unnest(seats) AS team,
           unnest([p[1] * (p[2] * p[3] + (1 - p[2]) * p[4]),
                   (1 - p[1]) * (p[2] * p[5] + (1 - p[2]) * p[6]),
                   p[2] * (p[1] * (1 - p[3]) + (1 - p[1]) * (1 - p[5])),
                   (1 - p[2]) * (p[1] * (1 - p[4]) + (1 - p[1]) * (1 - p[6]))]) AS title_prob
    FROM chances
)
SELECT season, week, home_team, away_team, champion, title_prob AS champion_prob,
       (row_number() OVER likeliest)::INTEGER AS champion_rank, first_value(team) OVER likeliest AS favourite
FROM odds
WINDOW likeliest AS (PARTITION BY season, week, home_team, away_team ORDER BY round(title_prob, 9) DESC, team)
QUALIFY team = champion
