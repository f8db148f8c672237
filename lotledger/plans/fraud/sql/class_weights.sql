WITH sizes AS (
  SELECT class, count(*) AS m, sum(count(*)) OVER () AS n FROM card_transactions GROUP BY class
),
shares AS (SELECT *, (n + 4) // 5 AS t, t * m // n AS whole, t * m % n AS remainder FROM sizes),
quotas AS (
  SELECT
    class,
    m,
    whole + (row_number() OVER (ORDER BY remainder DESC, class) <= t - sum(whole) OVER ())::INTEGER
      AS quota
  FROM shares
)
SELECT
  class,
  (m - quota)::BIGINT AS train_rows,
  quota::BIGINT AS test_rows,
  sum(train_rows) OVER () / nullif(count_if(train_rows > 0) OVER () * train_rows, 0)
    AS balanced_weight,
  if(class = 1, sum(if(class = 0, train_rows, 0)) OVER () / nullif(train_rows, 0), 1)
    AS boost_weight
FROM quotas
