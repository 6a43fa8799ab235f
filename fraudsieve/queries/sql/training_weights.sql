SELECT
    event_id,
    is_fraud_flag,
    if(is_fraud_flag = 1, 1 / rate, 1) AS class_weight,
    if(is_fraud_flag = 1, abs(transaction_amount / (rate * top)), 1) AS amount_weight
FROM (SELECT *, avg(is_fraud_flag) OVER () AS rate, max(transaction_amount) OVER () AS top FROM labelled)
