-- Users who rated a movie of each genre in each calendar month.
SELECT g.genre, date_trunc('month', make_timestamp(r.timestamp * 1000000))::DATE AS month, count(DISTINCT r.userId) AS n_raters
FROM movie_ratings r
JOIN (SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM movie_catalog) g USING (movieId)
GROUP BY ALL
