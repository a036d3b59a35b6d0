-- Rows per distinct score, null included.
SELECT rating, count(*) AS n_rows, count(*) / (SELECT count(*) FROM movie_ratings) AS share,
       coalesce(rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0), false) AS valid
FROM movie_ratings GROUP BY rating
