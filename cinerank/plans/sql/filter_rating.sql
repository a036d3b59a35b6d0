-- Rating rows with a score strictly above 4.
SELECT * FROM movie_ratings WHERE rating > 4
