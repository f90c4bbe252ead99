WITH pieces AS (
  SELECT lang, list_filter(regexp_split_to_array(piece, '[\x20\x09]+'), lambda w: w <> '') AS w
  FROM (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
  )
), counts AS (
  SELECT lang, size, phrase, count(*) AS n
  FROM (SELECT lang, size, array_to_string(w[i : i + size - 1], ' ') AS phrase
        FROM (SELECT lang, w, size, unnest(range(1, len(w) - size + 2)) AS i
              FROM pieces CROSS JOIN (SELECT unnest([1, 2, 3, 4]) AS size) WHERE len(w) >= size))
  GROUP BY ALL
), candidates AS (
  SELECT lang, size, phrase, n AS a, string_split(phrase, ' ') AS w FROM counts WHERE size > 1 AND n >= 30
), cuts AS (
  SELECT c.lang, phrase, a, k, l.n AS l, r.n AS r, ((2000000::HUGEINT * a) // (l.n + r.n))::BIGINT AS score
  FROM (SELECT *, array_to_string(w[:k], ' ') AS first, array_to_string(w[k + 1 :], ' ') AS rest
        FROM (SELECT *, unnest(range(1, size)) AS k FROM candidates)) c
  JOIN (SELECT lang, phrase AS first, n FROM counts) l USING (lang, first)
  JOIN (SELECT lang, phrase AS rest, n FROM counts) r USING (lang, rest)
), inside AS (
  SELECT lang, array_to_string(w[i : i + words - 1], ' ') AS phrase, max(a) AS longer
  FROM (SELECT *, unnest(range(1, size - words + 2)) AS i FROM (SELECT *, unnest(range(2, size)) AS words FROM candidates))
  GROUP BY ALL
), lowest AS (
  SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
), ranked AS (
  SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, score
  FROM lowest LEFT JOIN inside USING (lang, phrase)
  WHERE longer IS NULL OR 100 * longer < 80 * a
)
SELECT lang, rank, phrase, a, l, r, n::BIGINT AS n, score
FROM ranked JOIN (SELECT lang, sum(n) AS n FROM counts WHERE size = 1 GROUP BY lang) USING (lang)
WHERE rank <= 2000
