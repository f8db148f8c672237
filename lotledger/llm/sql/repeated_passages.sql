-- What is left of each document without the windows of 35 words that start in several places.
WITH split AS ({{document_words}}),
repeated AS (
    SELECT doc_id, place
    FROM (
        SELECT doc_id, unnest(range(1, len(words) - 33)) AS place, unnest(list_transform(
            range(1, len(words) - 33), lambda i: array_to_string(words[i:i + 34], ' ')
        )) AS passage
        FROM split
    )
    QUALIFY count(*) OVER (PARTITION BY passage) > 1
),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 35)) AS place FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS joined
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
    sha256(coalesce(joined, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
