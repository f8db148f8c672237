WITH judged AS (
  SELECT
    update_id,
    permit_number,
    CASE
      WHEN NOT complete THEN 'incomplete'
      WHEN update_id IN (
        SELECT update_id FROM ({{check_foreign_keys}}) WHERE parent_table <> 'permit_dates'
      ) THEN 'no_parent'
      WHEN permit_number IN (SELECT permit_number FROM ({{labelled_facts}})) THEN 'duplicate'
    END AS refusal
  FROM ({{typed_updates}})
  WHERE year(issued_at) >= 2012
)
SELECT
  update_id,
  permit_number,
  coalesce(
    refusal,
    CASE update_id
      WHEN min(update_id) OVER (PARTITION BY permit_number, refusal) THEN 'inserted'
      ELSE 'duplicate'
    END
  ) AS outcome
FROM judged
