-- Rows, distinct users, distinct movies, and movies with a score strictly above 4.
SELECT count(*) AS nb_ratings, count(DISTINCT userId) AS nb_users, count(DISTINCT movieId) AS nb_movies,
       count(DISTINCT CASE WHEN rating > 4 THEN movieId END) AS nb_good_movies
FROM movie_ratings
