WITH judged AS (SELECT *, ((score > 0.5)::INTEGER = label)::INTEGER AS hit FROM examples)
SELECT count(*) AS n_examples, count(*) FILTER (hit = 0) AS n_misclassified, avg(hit) AS accuracy,
    (SELECT avg(recall) FROM (SELECT avg(hit) AS recall FROM judged GROUP BY label)) AS balanced_accuracy,
    avg(-ln(greatest(CASE WHEN label = 1 THEN score ELSE 1 - score END, 1e-15))) AS log_loss,
    (SELECT avg((sign(p.score - n.score) + 1) / 2) FROM examples p, examples n WHERE p.label = 1 AND n.label = 0) AS roc_auc
FROM judged
