-- Test RMSE over scorable rows.
WITH v AS (
  SELECT userId, movieId, rating, timestamp,
         CAST(('0x' || substr(md5('42:' || userId || ':' || movieId), 1, 8)) AS BIGINT) % 100 < 80 AS is_train
  FROM movie_ratings WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
), mm AS (SELECT movieId, avg(rating) AS m FROM v WHERE is_train GROUP BY movieId),
ku AS (SELECT DISTINCT userId FROM v WHERE is_train),
t AS (
  -- Test rows scored by their movie's mean training rating; NULL stands for an unscorable row.
  SELECT v.userId, v.movieId, v.rating, v.timestamp,
         CASE WHEN ku.userId IS NOT NULL AND mm.m IS NOT NULL THEN mm.m END AS prediction
  FROM v LEFT JOIN mm ON v.movieId = mm.movieId LEFT JOIN ku ON v.userId = ku.userId
  WHERE NOT v.is_train
)
SELECT sqrt(avg((rating - prediction) * (rating - prediction))) AS rmse, count(prediction) AS n_scored,
       count(*) - count(prediction) AS n_dropped
FROM t
