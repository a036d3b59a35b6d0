-- Every catalog movie with its valid-rating count, mean and sample stddev.
WITH v AS (
  SELECT movieId, count(*) AS n, avg(rating) AS a, stddev_samp(rating) AS s
  FROM movie_ratings WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
  GROUP BY movieId
)
SELECT c.movieId, c.title, c.genres, coalesce(v.n, 0) AS n_ratings, v.a AS avg_rating, v.s AS stddev_rating
FROM movie_catalog c LEFT JOIN v ON c.movieId = v.movieId
