-- Valid ratings with their fold out of four.
SELECT userId, movieId, rating, timestamp,
       CAST(CAST(('0x' || substr(md5('42:' || userId || ':' || movieId), 1, 8)) AS BIGINT) % 4 AS INTEGER) AS fold
FROM movie_ratings WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
