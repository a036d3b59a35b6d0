-- Per UTC day of rating time: rows, distinct users, mean valid score.
SELECT DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS day, count(*) AS n_rows,
       count(DISTINCT userId) AS n_users,
       avg(CASE WHEN rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN rating END) AS avg_rating
FROM movie_ratings GROUP BY 1
