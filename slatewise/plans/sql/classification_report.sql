WITH counts AS (
    SELECT class, count(*) FILTER (label = class) AS support, count(*) FILTER ((score > 0.5)::INTEGER = class) AS predicted,
        count(*) FILTER (label = class AND (score > 0.5)::INTEGER = class) AS hits
    FROM (VALUES (0), (1)) classes(class) LEFT JOIN examples ON true GROUP BY class
),
measures AS (
    SELECT class::VARCHAR AS scope, coalesce(hits / nullif(predicted, 0), 0) AS p, coalesce(hits / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1, support
    FROM counts
)
SELECT scope, p AS "precision", r AS recall, f1, support FROM measures
UNION ALL SELECT 'macro', avg(p), avg(r), avg(f1), sum(support)::BIGINT FROM measures
UNION ALL SELECT 'weighted', sum(p * support) / greatest(sum(support), 1), sum(r * support) / greatest(sum(support), 1),
    sum(f1 * support) / greatest(sum(support), 1), sum(support)::BIGINT FROM measures
