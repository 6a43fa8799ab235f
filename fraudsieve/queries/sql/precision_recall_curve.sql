SELECT
    model_name,
    score AS threshold,
    (sum(count(*)) OVER from_top)::BIGINT AS flagged_count,
    (sum(sum(is_fraud_flag)) OVER from_top)::BIGINT AS tp_count,
    tp_count / flagged_count AS "precision",
    tp_count / nullif(sum(sum(is_fraud_flag)) OVER (PARTITION BY model_name), 0) AS recall
FROM scored
GROUP BY model_name, score
WINDOW from_top AS (PARTITION BY model_name ORDER BY score DESC)
UNION ALL
SELECT DISTINCT model_name, NULL, 0, 0, 1, 0 FROM scored
