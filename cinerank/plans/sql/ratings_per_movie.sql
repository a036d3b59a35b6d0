-- Rows per rated movie.
SELECT movieId, count(*) AS counts FROM movie_ratings GROUP BY movieId ORDER BY movieId
