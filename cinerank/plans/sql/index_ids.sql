-- Dense ascending indexes of user ids and of movie ids.
SELECT 'user' AS kind, userId AS id, CAST(row_number() OVER (ORDER BY userId) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT userId FROM movie_ratings)
UNION ALL
SELECT 'movie', movieId, CAST(row_number() OVER (ORDER BY movieId) - 1 AS INTEGER)
FROM (SELECT DISTINCT movieId FROM movie_ratings)
