-- Test RMSE of global, user and movie mean predictors fitted on training rows.
WITH v AS (
  SELECT userId, movieId, rating,
         CAST(('0x' || substr(md5('42:' || userId || ':' || movieId), 1, 8)) AS BIGINT) % 100 < 80 AS is_train
  FROM movie_ratings WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
), g AS (SELECT avg(rating) AS m FROM v WHERE is_train),
um AS (SELECT userId, avg(rating) AS m FROM v WHERE is_train GROUP BY userId),
mm AS (SELECT movieId, avg(rating) AS m FROM v WHERE is_train GROUP BY movieId),
t AS (
  SELECT v.rating, g.m AS pg, um.m AS pu, mm.m AS pm
  FROM v CROSS JOIN g LEFT JOIN um ON v.userId = um.userId LEFT JOIN mm ON v.movieId = mm.movieId
  WHERE NOT v.is_train
)
SELECT 'global' AS predictor, sqrt(avg((rating - pg) * (rating - pg))) AS rmse, count(pg) AS n_scored, count(*) AS n_test FROM t
UNION ALL SELECT 'user', sqrt(avg((rating - pu) * (rating - pu))), count(pu), count(*) FROM t
UNION ALL SELECT 'movie', sqrt(avg((rating - pm) * (rating - pm))), count(pm), count(*) FROM t
