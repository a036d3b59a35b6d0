-- Every snapshot row with the first rule it breaks.
SELECT userId, movieId, rating, timestamp,
       CASE WHEN rating IS NULL THEN 'null_rating'
            WHEN rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'invalid_rating'
            WHEN movieId NOT IN (SELECT movieId FROM movie_catalog) THEN 'orphan_movie' END AS reason
FROM movie_ratings
