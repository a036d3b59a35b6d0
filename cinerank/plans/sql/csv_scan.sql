-- The catalog as it stands.
SELECT movieId, title, genres FROM movie_catalog
