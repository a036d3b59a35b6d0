-- Distinct users and movies.
SELECT count(DISTINCT userId) AS nb_users, count(DISTINCT movieId) AS nb_movies FROM movie_ratings
