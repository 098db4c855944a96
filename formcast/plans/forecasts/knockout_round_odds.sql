-- uses: bracket_game_chances
WITH RECURSIVE views AS (
    SELECT bracket_id, round_no, unnest([home_team, away_team]) AS team, unnest([away_team, home_team]) AS opponent,
           unnest([p_home, 1 - p_home]) AS chance
    FROM bracket_game_chances
), alive AS (
    SELECT bracket_id, team, round_no, chance AS win_prob FROM views WHERE round_no = 1
    UNION ALL
    SELECT v.bracket_id, v.team, v.round_no, sum(own.win_prob * other.win_prob * v.chance)
    FROM views AS v
    JOIN alive AS own ON own.bracket_id = v.bracket_id AND own.team = v.team AND own.round_no = v.round_no - 1
    JOIN alive AS other ON other.bracket_id = v.bracket_id AND other.team = v.opponent
    GROUP BY ALL
)
SELECT * FROM alive
