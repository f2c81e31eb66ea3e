-- Each language's 2000 strongest phrases of 2 to 5 words among those that occur 100 times.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM documents, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]'
    )) AS split(piece)
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), counts AS (
    SELECT lang, words[place:place + size - 1] AS words, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS place FROM pieces), range(1, 6) AS sizes(size)
    WHERE place + size - 1 <= len(words)
    GROUP BY ALL HAVING f >= 100
), candidates AS (
    SELECT *, array_to_string(words, ' ') AS phrase FROM counts WHERE len(words) >= 2
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS cut FROM candidates AS own
    WHERE NOT EXISTS (
        SELECT 1 FROM candidates AS longer
        WHERE longer.lang = own.lang AND longer.f >= own.f AND len(longer.words) > len(own.words)
            AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' ')
    )
), weakest AS (
    SELECT cuts.lang, phrase, cuts.f AS a, head.f AS l, tail.f AS r, n,
        (1000 * a::HUGEINT * n // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts
    JOIN totals ON totals.lang = cuts.lang
    JOIN counts AS head ON head.lang = cuts.lang AND head.words = cuts.words[:cut]
    JOIN counts AS tail ON tail.lang = cuts.lang AND tail.words = cuts.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest QUALIFY rank <= 2000
