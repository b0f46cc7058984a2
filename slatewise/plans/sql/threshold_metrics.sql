WITH measures AS (
    SELECT avg(((score > 0.5)::INTEGER = label)::INTEGER) AS accuracy,
        count(*) FILTER (score > 0.5 AND label = 1) / (count(*) FILTER (score > 0.5) + 1e-7) AS p,
        count(*) FILTER (score > 0.5 AND label = 1) / (count(*) FILTER (label = 1) + 1e-7) AS r
    FROM examples
)
SELECT accuracy, p AS "precision", r AS recall, 2 * p * r / (p + r + 1e-7) AS f1 FROM measures
