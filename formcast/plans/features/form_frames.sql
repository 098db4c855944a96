-- The spans that form is measured over. The season has no limit.
SELECT * FROM (VALUES (0, 'w3', 3), (1, 'w8', 8), (2, 's', 2147483647)) AS frames(place, prefix, n_back)
