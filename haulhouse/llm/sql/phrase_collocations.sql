WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang,
               unnest(regexp_split_to_array(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                            '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
), counts AS MATERIALIZED (
    SELECT lang, words, count(*) AS f
    FROM (
        SELECT lang, unnest([words[i + 1 : i + size] FOR i IN range(len(words) - size + 1)]) AS words
        FROM pieces, range(1, 6) AS sizes(size)
    )
    GROUP BY ALL
    HAVING f >= 100
), cuts AS (
    SELECT whole.lang, whole.words, whole.f AS a, beginning.f AS l, ending.f AS r, n,
           (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts) AS whole
    JOIN counts AS beginning ON beginning.lang = whole.lang AND beginning.words = whole.words[:k]
    JOIN counts AS ending ON ending.lang = whole.lang AND ending.words = whole.words[k + 1:]
    JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY ALL) AS totals ON totals.lang = whole.lang
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, k) = 1
), held AS (
    SELECT lang, words[first:last] AS words, f
    FROM counts, range(1, 6) AS firsts(first), range(1, 6) AS lasts(last)
    WHERE last <= len(counts.words) AND last - first + 1 BETWEEN 2 AND len(counts.words) - 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(words, ' ')) AS rank,
       array_to_string(words, ' ') AS phrase, a, l, r, n, score
FROM cuts
WHERE NOT EXISTS (FROM held WHERE held.lang = cuts.lang AND held.words = cuts.words AND held.f >= a)
QUALIFY rank <= 2000
