-- Every field of every non-empty line of the uploads, headers included, with its kind.
WITH lines AS (
  SELECT file_id, generate_subscripts(parts, 1)::INTEGER AS line_no, unnest(parts) AS line
  FROM (
    SELECT file_id, regexp_split_to_array(ltrim(content, chr(65279)), '\r?\n') AS parts
    FROM transaction_files
  )
),
fields AS (
  SELECT
    file_id,
    line_no,
    len(tokens) AS field_count,
    generate_subscripts(tokens, 1)::INTEGER AS position,
    regexp_replace(unnest(tokens), '^"(.*)"$', '\1') AS field
  FROM (SELECT *, regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1) AS tokens FROM lines)
  WHERE line <> ''
)
SELECT
  *,
  CASE
    WHEN field = '' THEN 'empty'
    WHEN regexp_full_match(field, '[+-]?\d+') AND try_cast(field AS BIGINT) IS NOT NULL
      THEN 'integer'
    WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'decimal'
    ELSE 'text'
  END AS kind
FROM fields
