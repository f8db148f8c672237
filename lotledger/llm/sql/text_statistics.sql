-- The counts behind the base rules for quality.
WITH split AS (
    SELECT *, list_filter(
        string_split(coalesce(text, ''), chr(10)),
        lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
    ) AS lines
    FROM ({{document_words}})
),
repeated AS (
    SELECT doc_id, place
    FROM (
        SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
            unnest(list_transform(range(1, len(words) - 1), lambda i: words[i:i + 2])) AS triple
        FROM split
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS word FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
