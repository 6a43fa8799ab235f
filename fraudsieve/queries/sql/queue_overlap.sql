WITH reviews AS (
    SELECT model_name, event_id, fraud_amount FROM scored WHERE score_rank <= 120
),
queues AS (
    SELECT model_name, count(*) AS size, sum(fraud_amount) AS fraud FROM reviews GROUP BY model_name
),
common AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS size, sum(a.fraud_amount) AS fraud
    FROM reviews a JOIN reviews b USING (event_id)
    GROUP BY 1, 2
)
SELECT
    a.model_name AS model_a,
    b.model_name AS model_b,
    coalesce(c.size, 0) AS both_count,
    a.size - coalesce(c.size, 0) AS only_a_count,
    b.size - coalesce(c.size, 0) AS only_b_count,
    coalesce(c.fraud, 0)::DOUBLE AS both_fraud_amount,
    (a.fraud - coalesce(c.fraud, 0))::DOUBLE AS only_a_fraud_amount,
    (b.fraud - coalesce(c.fraud, 0))::DOUBLE AS only_b_fraud_amount
FROM queues a
JOIN queues b ON a.model_name < b.model_name
LEFT JOIN common c ON c.model_a = a.model_name AND c.model_b = b.model_name
