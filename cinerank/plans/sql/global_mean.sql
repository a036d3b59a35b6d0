-- Mean and count of valid ratings.
SELECT avg(rating) AS mean_rating, count(*) AS n_ratings FROM movie_ratings
WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
