-- Rating rows with their movie's title and genres.
SELECT r.userId, r.movieId, r.rating, r.timestamp, c.title, c.genres
FROM movie_ratings r JOIN movie_catalog c ON r.movieId = c.movieId
