-- Every rating row of user 10.
SELECT * FROM movie_ratings WHERE userId = 10
