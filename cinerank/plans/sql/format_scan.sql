-- The ratings as they stand.
SELECT userId, movieId, rating, timestamp FROM movie_ratings
