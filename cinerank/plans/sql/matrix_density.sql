-- Size and fill of the user-by-movie matrix.
SELECT nb_users, nb_movies, nb_ratings, nb_users * nb_movies AS matrix_size,
       CASE WHEN nb_users * nb_movies > 0 THEN nb_ratings / (nb_users * nb_movies) * 100 END AS percentage
FROM (SELECT count(DISTINCT userId) AS nb_users, count(DISTINCT movieId) AS nb_movies, count(*) AS nb_ratings
      FROM movie_ratings)
