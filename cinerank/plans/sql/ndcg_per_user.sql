-- Per-user NDCG without unscorable rows, and with them placed first as an unfiltered sort does.
WITH v AS (
  SELECT userId, movieId, rating, timestamp,
         CAST(('0x' || substr(md5('42:' || userId || ':' || movieId), 1, 8)) AS BIGINT) % 100 < 80 AS is_train
  FROM movie_ratings WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
), mm AS (SELECT movieId, avg(rating) AS m FROM v WHERE is_train GROUP BY movieId),
ku AS (SELECT DISTINCT userId FROM v WHERE is_train),
t AS (
  -- Test rows scored by their movie's mean training rating; NULL stands for an unscorable row.
  SELECT v.userId, v.movieId, v.rating, v.timestamp,
         CASE WHEN ku.userId IS NOT NULL AND mm.m IS NOT NULL THEN mm.m END AS prediction
  FROM v LEFT JOIN mm ON v.movieId = mm.movieId LEFT JOIN ku ON v.userId = ku.userId
  WHERE NOT v.is_train
), r AS (
  SELECT userId, rating, prediction IS NOT NULL AS ok,
         row_number() OVER (PARTITION BY userId, prediction IS NOT NULL ORDER BY prediction DESC, movieId, rating DESC) AS p,
         row_number() OVER (PARTITION BY userId, prediction IS NOT NULL ORDER BY rating DESC, movieId) AS i,
         row_number() OVER (PARTITION BY userId ORDER BY prediction IS NULL DESC, prediction DESC, movieId, rating DESC) AS pa,
         row_number() OVER (PARTITION BY userId ORDER BY rating DESC, movieId) AS ia
  FROM t
), s AS (
  SELECT userId,
         sum(CASE WHEN ok THEN rating / log2(p + 1) END) AS dcg, sum(CASE WHEN ok THEN rating / log2(i + 1) END) AS idcg,
         sum(rating / log2(pa + 1)) AS dcg_ref, sum(rating / log2(ia + 1)) AS idcg_ref,
         count(*) FILTER (WHERE ok) AS n_items, count(*) FILTER (WHERE NOT ok) AS n_cold
  FROM r GROUP BY userId
)
SELECT userId, CASE WHEN idcg > 0 THEN least(dcg / idcg, 1.0) END AS ndcg,
       CASE WHEN idcg_ref > 0 THEN least(dcg_ref / idcg_ref, 1.0) END AS ndcg_ref, n_items, n_cold
FROM s
