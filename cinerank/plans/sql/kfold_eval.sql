-- Per-fold and mean RMSE of the item-mean baseline for 4-fold and 10-fold cross-validation.
WITH b AS (
  SELECT userId, movieId, rating,
         CAST(('0x' || substr(md5('42:' || userId || ':' || movieId), 1, 8)) AS BIGINT) AS h
  FROM movie_ratings WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
), v AS (
  SELECT k.k, CAST(h % k.k AS INTEGER) AS fold, userId, movieId, rating
  FROM b CROSS JOIN (SELECT 4 AS k UNION ALL SELECT 10) k
), f AS (SELECT DISTINCT k, fold FROM v),
mm AS (
  SELECT f.k, f.fold, v.movieId, avg(v.rating) AS m
  FROM f JOIN v ON v.k = f.k AND v.fold <> f.fold GROUP BY f.k, f.fold, v.movieId
), ku AS (
  SELECT DISTINCT f.k, f.fold, v.userId FROM f JOIN v ON v.k = f.k AND v.fold <> f.fold
), t AS (
  SELECT v.k, v.fold, v.rating, CASE WHEN ku.userId IS NOT NULL THEN mm.m END AS prediction
  FROM v LEFT JOIN mm ON v.k = mm.k AND v.fold = mm.fold AND v.movieId = mm.movieId
  LEFT JOIN ku ON v.k = ku.k AND v.fold = ku.fold AND v.userId = ku.userId
), per AS (
  SELECT k, fold, sqrt(avg((rating - prediction) * (rating - prediction))) AS rmse, count(*) AS n_test,
         count(prediction) AS n_scored
  FROM t GROUP BY k, fold
)
SELECT * FROM per
UNION ALL SELECT k, NULL, avg(rmse), NULL, NULL FROM per GROUP BY k
