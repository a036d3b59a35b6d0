-- Per genre name of the catalog: movies, valid ratings of those movies, mean score.
WITH g AS (
  SELECT DISTINCT movieId, unnest(string_split(genres, '|')) AS genre FROM movie_catalog
), v AS (
  SELECT movieId, rating FROM movie_ratings WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
)
SELECT g.genre, count(DISTINCT g.movieId) AS n_movies, count(v.rating) AS n_ratings, avg(v.rating) AS avg_rating
FROM g LEFT JOIN v ON g.movieId = v.movieId
GROUP BY g.genre
