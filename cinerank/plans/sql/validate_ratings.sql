-- Rows failing each data rule.
SELECT 'total_rows' AS rule, count(*) AS failing_rows FROM movie_ratings
UNION ALL SELECT 'null_rating', count(*) FROM movie_ratings WHERE rating IS NULL
UNION ALL SELECT 'invalid_rating', count(*) FROM movie_ratings
  WHERE rating IS NOT NULL AND rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
UNION ALL SELECT 'orphan_movie', count(*) FROM movie_ratings WHERE movieId NOT IN (SELECT movieId FROM movie_catalog)
UNION ALL SELECT 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT userId, movieId, rating, timestamp FROM movie_ratings)) FROM movie_ratings
UNION ALL SELECT 'repeated_pair', count(*) - (SELECT count(*) FROM (SELECT DISTINCT userId, movieId FROM movie_ratings)) FROM movie_ratings
UNION ALL SELECT 'future_time', count(*) FROM movie_ratings WHERE timestamp > 1735689600
