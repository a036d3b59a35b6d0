-- Count and mean score per block of 100000 user ids by 10000 movie ids.
SELECT CAST(floor(userId / 100000) AS BIGINT) AS user_block, CAST(floor(movieId / 10000) AS BIGINT) AS movie_block,
       count(*) AS n_ratings, avg(rating) AS avg_rating
FROM movie_ratings GROUP BY 1, 2
