-- Five statistics of every ratings column over its non-null values.
WITH s AS (
  SELECT
    count(userId) AS cu, avg(userId) AS mu, stddev_samp(userId) AS su, min(userId) AS lu, max(userId) AS hu,
    count(movieId) AS cm, avg(movieId) AS mm, stddev_samp(movieId) AS sm, min(movieId) AS lm, max(movieId) AS hm,
    count(rating) AS cr, avg(rating) AS mr, stddev_samp(rating) AS sr, min(rating) AS lr, max(rating) AS hr,
    count(timestamp) AS ct, avg(timestamp) AS mt, stddev_samp(timestamp) AS st, min(timestamp) AS lt, max(timestamp) AS ht
  FROM movie_ratings
)
SELECT 'count' AS summary, CAST(cu AS DOUBLE) AS userId, CAST(cm AS DOUBLE) AS movieId, CAST(cr AS DOUBLE) AS rating, CAST(ct AS DOUBLE) AS timestamp FROM s
UNION ALL SELECT 'mean', mu, mm, mr, mt FROM s
UNION ALL SELECT 'stddev', su, sm, sr, st FROM s
UNION ALL SELECT 'min', CAST(lu AS DOUBLE), CAST(lm AS DOUBLE), lr, CAST(lt AS DOUBLE) FROM s
UNION ALL SELECT 'max', CAST(hu AS DOUBLE), CAST(hm AS DOUBLE), hr, CAST(ht AS DOUBLE) FROM s
