-- Test rows whose user, movie or both have no training row.
WITH v AS (
  SELECT userId, movieId,
         CAST(('0x' || substr(md5('42:' || userId || ':' || movieId), 1, 8)) AS BIGINT) % 100 < 80 AS is_train
  FROM movie_ratings WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
), t AS (
  SELECT userId NOT IN (SELECT userId FROM v WHERE is_train) AS cu,
         movieId NOT IN (SELECT movieId FROM v WHERE is_train) AS cm
  FROM v WHERE NOT is_train
)
SELECT (SELECT count(*) FROM v WHERE is_train) AS n_train, count(*) AS n_test,
       count(*) FILTER (WHERE cu) AS n_cold_user, count(*) FILTER (WHERE cm) AS n_cold_movie,
       count(*) FILTER (WHERE cu AND cm) AS n_cold_both, count(*) FILTER (WHERE cu OR cm) AS n_unscorable
FROM t
