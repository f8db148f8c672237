SELECT strftime(issued_at, '%Y-%m') AS year_month, count(*) AS permit_count
FROM ({{staged_permits}})
WHERE year(issued_at) = 2022
GROUP BY ALL
