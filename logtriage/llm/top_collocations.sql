WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), split AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), occurrences AS (
    SELECT lang, unnest(list_transform(range(1, len(words) - size + 2), lambda i: words[i:i + size - 1])) AS words
    FROM split, range(1, 4) sizes(size)
), counts AS (
    SELECT lang, words, count(*) AS uses FROM occurrences GROUP BY ALL
), totals AS (
    SELECT lang, CAST(sum(uses) AS BIGINT) AS n FROM counts WHERE len(words) = 1 GROUP BY ALL
), candidates AS (
    SELECT lang, words, uses AS a FROM counts WHERE len(words) > 1 AND uses >= 10
), inner_pairs AS (
    SELECT lang, unnest([words[1:2], words[2:3]]) AS words, a FROM candidates WHERE len(words) = 3
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k
    FROM candidates c
    WHERE NOT EXISTS (SELECT 1 FROM inner_pairs p WHERE p.lang = c.lang AND p.words = c.words AND 100 * p.a >= 50 * c.a)
), weakest AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, a, head.uses AS l, tail.uses AS r,
           CAST(1000000::HUGEINT * a * a // (head.uses::HUGEINT * tail.uses) AS BIGINT) AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest JOIN totals USING (lang)
QUALIFY rank <= 2000
