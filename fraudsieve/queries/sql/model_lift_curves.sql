WITH common AS (
    SELECT * FROM scored
    QUALIFY count(*) OVER (PARTITION BY event_id) = (SELECT count(DISTINCT model_name) FROM predictions)
)
SELECT DISTINCT
    model_name,
    score AS threshold,
    sum(is_fraud_flag) OVER from_top / nullif(sum(is_fraud_flag) OVER whole, 0) AS recall,
    avg(is_fraud_flag) OVER from_top / nullif(avg(is_fraud_flag) OVER whole, 0) AS normalized_precision
FROM common
WINDOW whole AS (PARTITION BY model_name), from_top AS (PARTITION BY model_name ORDER BY score DESC)
