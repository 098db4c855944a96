-- uses: live_game_scores
WITH sides AS (
    SELECT season, p_home AS chance, home_odds AS odds, market_home_prob AS price,
           home_score AS scored, away_score AS allowed
    FROM live_game_scores
    UNION ALL
    SELECT season, 1 - p_home, away_odds, market_away_prob, away_score, home_score FROM live_game_scores
), offers AS (
    SELECT *, abs(odds) >= 100 AND chance - price > min_edge_pct / 100 AS staked,
           CASE WHEN scored > allowed THEN 1 / price - 1 WHEN scored < allowed THEN -1 ELSE 0 END AS gain
    FROM sides, (VALUES (0), (5), (10)) AS edges(min_edge_pct)
)
SELECT season, min_edge_pct, count(*) FILTER (staked) AS n_bets, count(*) FILTER (staked AND scored > allowed) AS n_won,
       coalesce(sum(gain) FILTER (staked), 0) AS profit
FROM offers
GROUP BY ALL
