-- Rated movies missing from the catalog.
SELECT movieId, count(*) AS n_rows, count(DISTINCT userId) AS n_users
FROM movie_ratings WHERE movieId NOT IN (SELECT movieId FROM movie_catalog)
GROUP BY movieId
