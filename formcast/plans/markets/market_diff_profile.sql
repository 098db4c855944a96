-- uses: labelled_games
SELECT count(*) AS n_games, avg(value) AS mean_value, stddev_samp(value) AS stddev_value, min(value) AS min_value,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max_value, avg((value = 0)::DOUBLE) AS zero_share
FROM (SELECT market_prob_diff AS value FROM labelled_games)
