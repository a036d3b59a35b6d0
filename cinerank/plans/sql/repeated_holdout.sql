-- Per-round and mean test RMSE of the item-mean baseline over four fresh 3:1 splits.
WITH v AS (
  SELECT r.round, userId, movieId, rating,
         CAST(('0x' || substr(md5(r.round || ':' || userId || ':' || movieId), 1, 8)) AS BIGINT) % 4 = 0 AS is_test
  FROM movie_ratings CROSS JOIN (SELECT unnest(range(1, 5)) AS round) r
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
), mm AS (SELECT round, movieId, avg(rating) AS m FROM v WHERE NOT is_test GROUP BY round, movieId),
ku AS (SELECT DISTINCT round, userId FROM v WHERE NOT is_test),
t AS (
  SELECT v.round, v.rating, CASE WHEN ku.userId IS NOT NULL THEN mm.m END AS prediction
  FROM v LEFT JOIN mm ON v.round = mm.round AND v.movieId = mm.movieId
  LEFT JOIN ku ON v.round = ku.round AND v.userId = ku.userId
  WHERE v.is_test
), per AS (
  SELECT CAST(round AS INTEGER) AS round, sqrt(avg((rating - prediction) * (rating - prediction))) AS rmse,
         count(*) AS n_test, count(prediction) AS n_scored
  FROM t GROUP BY round
)
SELECT * FROM per
UNION ALL SELECT NULL, avg(rmse), NULL, NULL FROM per
