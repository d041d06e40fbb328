WITH titles AS (
    SELECT video_name AS text, count(*) AS plays FROM plays WHERE video_name IS NOT NULL GROUP BY 1
), countries AS (
    SELECT user_country AS text, count(*) AS plays FROM plays WHERE user_country IS NOT NULL GROUP BY 1
), listed AS (
    SELECT DISTINCT video_name AS text FROM video_catalog WHERE video_name IS NOT NULL
), pairs AS (
    SELECT 'video_name' AS column_name, s.text AS spelling, c.text AS candidate, s.plays,
           coalesce(c.plays, 0) AS candidate_plays
    FROM (FROM titles ANTI JOIN listed USING (text)) s, (FROM listed LEFT JOIN titles USING (text)) c
    UNION ALL
    SELECT 'user_country', s.text, c.text, s.plays, c.plays
    FROM countries s JOIN countries c ON c.plays > s.plays
), compared AS (
    SELECT *, lower(replace(trim(spelling, ' '), 'İ', 'i' || chr(775))) AS a,
              lower(replace(trim(candidate, ' '), 'İ', 'i' || chr(775))) AS b
    FROM pairs
), coded AS (
    -- DuckDB counts edits in bytes, so each character of a pair gets a one-byte code.
    SELECT *, array_to_string(list_distinct(string_split(a || b, '')), '') AS alphabet,
              array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS codes
    FROM compared WHERE abs(length(a) - length(b)) <= 2 AND levenshtein(a, b) <= 8
), measured AS (
    SELECT *, levenshtein(translate(a, alphabet, codes), translate(b, alphabet, codes))::INT AS distance
    FROM coded
)
SELECT column_name, spelling, candidate, distance,
       row_number() OVER (
           PARTITION BY column_name, spelling ORDER BY distance, candidate_plays DESC, candidate
       )::INT AS place,
       plays
FROM measured
WHERE distance <= 2 AND 2 * distance < greatest(length(a), length(b))
