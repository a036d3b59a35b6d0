-- Every row of the users whose seeded hash falls in the first tenth of the 32-bit range.
SELECT userId, movieId, rating, timestamp FROM movie_ratings
WHERE CAST(('0x' || substr(md5('42:' || userId), 1, 8)) AS BIGINT) < 429496729
