-- Accepted lines of every distinct rating-file delivery, typed.
WITH f AS (
  SELECT DISTINCT path, received_at, regexp_replace(body, '^\x{FEFF}', '') AS body FROM rating_files
), l AS (
  SELECT path, received_at, string_split(body, chr(10)) AS lines FROM f
), x AS (
  SELECT path, received_at, unnest(range(1, len(lines) + 1)) AS line_no, unnest(lines) AS raw,
         list_transform(string_split(regexp_replace(lines[1], '\r$', ''), ','), lambda h: trim(h)) AS header
  FROM l
), y AS (
  SELECT path, received_at, CAST(line_no AS INTEGER) AS line_no, header,
         string_split(regexp_replace(raw, '\r$', ''), ',') AS fields, regexp_replace(raw, '\r$', '') AS text
  FROM x WHERE line_no > 1
), z AS (
  SELECT path, received_at, line_no, text,
         len(fields) = len(header) AS count_ok,
         list_position(header, 'userId') > 0 AND list_position(header, 'movieId') > 0
           AND list_position(header, 'rating') > 0 AND list_position(header, 'timestamp') > 0 AS header_ok,
         trim(fields[list_position(header, 'userId')]) AS u, trim(fields[list_position(header, 'movieId')]) AS m,
         trim(fields[list_position(header, 'rating')]) AS r, trim(fields[list_position(header, 'timestamp')]) AS t
  FROM y WHERE trim(text) <> ''
), accepted AS (
  SELECT path, received_at, line_no, CAST(u AS BIGINT) AS userId, CAST(m AS BIGINT) AS movieId,
         TRY_CAST(r AS DOUBLE) AS rating, CAST(t AS BIGINT) AS timestamp
  FROM z
  WHERE header_ok AND count_ok
    AND regexp_full_match(u, '[0-9]+') AND TRY_CAST(u AS BIGINT) BETWEEN 1 AND 2147483647
    AND regexp_full_match(m, '[0-9]+') AND TRY_CAST(m AS BIGINT) BETWEEN 1 AND 2147483647
    AND TRY_CAST(r AS DOUBLE) IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND regexp_full_match(t, '-?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
)
SELECT * FROM accepted
