WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY city) AS n, rank() OVER (PARTITION BY city ORDER BY price) - 1 AS r
    FROM (SELECT DISTINCT city, price FROM offered)
),
binned AS (
    SELECT city, price,
        (CASE WHEN n = 1 THEN 0 ELSE greatest(0, (r * least(40, n) + n - 2) // (n - 1) - 1) END)::INTEGER AS price_bin
    FROM ranked
)
SELECT *, dense_rank() OVER (ORDER BY city, price_bin) - 1 AS city_price_bin FROM binned
