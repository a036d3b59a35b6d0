-- The 100 most-rated catalog movies, ties by id.
WITH v AS (
  SELECT movieId, count(*) AS n, avg(rating) AS a FROM movie_ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) GROUP BY movieId
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY v.n DESC, c.movieId) AS INTEGER) AS rank, c.movieId, c.title,
         v.n AS n_ratings, v.a AS avg_rating
  FROM v JOIN movie_catalog c ON c.movieId = v.movieId
)
SELECT * FROM r WHERE rank <= 100
