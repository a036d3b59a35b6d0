-- For users with one to four validly rated movies: the ten most-rated catalog movies they have no row for.
WITH v AS (
  SELECT userId, movieId FROM movie_ratings WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
), pop AS (
  SELECT c.movieId, count(v.movieId) AS n FROM movie_catalog c LEFT JOIN v ON c.movieId = v.movieId GROUP BY c.movieId
), cold AS (
  SELECT userId FROM v GROUP BY userId HAVING count(DISTINCT movieId) BETWEEN 1 AND 4
), seen AS (SELECT DISTINCT userId, movieId FROM movie_ratings),
cand AS (
  SELECT cold.userId, pop.movieId, pop.n FROM cold CROSS JOIN pop
  WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.userId = cold.userId AND seen.movieId = pop.movieId)
), r AS (
  SELECT userId, row_number() OVER (PARTITION BY userId ORDER BY n DESC, movieId) AS rank, movieId, n FROM cand
)
SELECT userId, CAST(rank AS INTEGER) AS rank, movieId, n AS n_ratings FROM r WHERE rank <= 10
