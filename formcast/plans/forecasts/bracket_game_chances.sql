-- For each full bracket, the chance that the team in the lower seat beats the one in the higher.
-- uses: team_strengths
WITH seats AS (
    SELECT *, count(*) OVER bracket AS n_teams
    FROM (SELECT bracket_id, 2 * side::BIGINT + unnest([0, 1]) AS seat, unnest([home_team, away_team]) AS team
          FROM (SELECT DISTINCT * FROM brackets))
    LEFT JOIN (FROM team_strengths WHERE season = 2025) USING (team)
    WINDOW bracket AS (PARTITION BY bracket_id)
    QUALIFY n_teams >= 4 AND bit_count(n_teams) = 1
        AND count(DISTINCT seat) OVER bracket = n_teams
        AND min(seat) OVER bracket = 0 AND max(seat) OVER bracket = n_teams - 1
        AND count(DISTINCT team) OVER bracket = n_teams AND count(strength) OVER bracket = n_teams
)
SELECT h.bracket_id, h.n_teams, h.seat // 2 AS side, h.team AS home_team, a.team AS away_team,
       length(bin(xor(h.seat, a.seat)))::INTEGER AS round_no,
       1 / (1 + exp(-(h.intercept + h.slope * list_avg(list_transform(h.strength, lambda own, k:
           1 / (1 + exp(-(h.base[k] + if(xor(h.seat, a.seat) = 1, h.venue[k], 0) + own - a.strength[k])))))))) AS p_home
FROM seats AS h
JOIN seats AS a ON a.bracket_id = h.bracket_id AND a.seat > h.seat
