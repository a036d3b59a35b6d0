-- Users per number of distinct validly rated movies, with the cumulative count.
WITH u AS (
  SELECT userId, count(DISTINCT movieId) AS n FROM movie_ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) GROUP BY userId
), h AS (SELECT n, count(*) AS n_users FROM u GROUP BY n)
SELECT n, n_users, CAST(sum(n_users) OVER (ORDER BY n) AS BIGINT) AS cum_users FROM h
