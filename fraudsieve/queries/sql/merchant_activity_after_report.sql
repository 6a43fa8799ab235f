SELECT
    merchant_id,
    count(reported_time) AS fraud_count,
    min(reported_time) AS first_reported_time,
    count(*) FILTER (later AND is_fraud_flag = 1) AS later_fraud_count,
    sum(if(later, fraud_amount, 0))::DOUBLE AS later_fraud_amount,
    count(*) FILTER (later AND is_fraud_flag = 0) AS later_honest_count,
    sum(if(later, amount - fraud_amount, 0))::DOUBLE AS later_honest_amount
FROM (
    SELECT *, transaction_time::DATE > min(reported_time::DATE) OVER (PARTITION BY merchant_id) AS later
    FROM labelled
    WHERE merchant_id IS NOT NULL
)
GROUP BY merchant_id
HAVING count(reported_time) > 0
