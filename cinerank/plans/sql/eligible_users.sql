-- Users with valid ratings of at least five distinct movies.
SELECT userId, count(DISTINCT movieId) AS n_movies FROM movie_ratings
WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
GROUP BY userId HAVING count(DISTINCT movieId) >= 5
