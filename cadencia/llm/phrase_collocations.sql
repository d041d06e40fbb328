WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), runs AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), grams AS (
    SELECT lang, size,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM runs, (VALUES (1), (2), (3)) AS sizes(size)
), counts AS (
    SELECT lang, size, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM grams GROUP BY lang, size, phrase HAVING count(*) >= 10
), cuts AS (
    SELECT *, unnest(range(1, size)) AS k FROM counts
), scored AS (
    SELECT c.lang, c.phrase, c.f AS a, head.f AS l, tail.f AS r,
           (1000000::HUGEINT * c.f * c.f // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.phrase = array_to_string(c.words[:k], ' ')
    JOIN counts tail ON tail.lang = c.lang AND tail.phrase = array_to_string(c.words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
), nested AS (
    SELECT lang, f, unnest([words[1] || ' ' || words[2], words[2] || ' ' || words[3]]) AS phrase
    FROM counts WHERE size = 3
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM runs GROUP BY lang
)
SELECT s.lang,
       row_number() OVER (PARTITION BY s.lang ORDER BY score DESC, a DESC, s.phrase) AS rank,
       s.phrase, a, l, r, n, score
FROM scored s
JOIN totals USING (lang)
WHERE NOT EXISTS (FROM nested x WHERE x.lang = s.lang AND x.phrase = s.phrase AND 100 * x.f >= 50 * a)
QUALIFY rank <= 2000
