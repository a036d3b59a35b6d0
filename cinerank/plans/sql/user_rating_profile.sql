-- Per user over valid ratings: rows, distinct movies, mean, min, max.
SELECT userId, count(*) AS n_ratings, count(DISTINCT movieId) AS n_movies, avg(rating) AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM movie_ratings WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
GROUP BY userId
