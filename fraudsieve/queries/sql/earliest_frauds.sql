SELECT
    row_number() OVER (ORDER BY transaction_time, event_id)::INT AS row_order,
    event_id,
    transaction_time,
    reported_time,
    transaction_amount
FROM labelled
WHERE is_fraud_flag = 1
QUALIFY row_order <= 5
