-- Valid ratings with the UTC year of the rating time.
SELECT userId, movieId, rating, timestamp,
       CAST(year(DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER)) AS INTEGER) AS year
FROM movie_ratings WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
