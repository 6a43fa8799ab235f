SELECT
    event_id,
    year_month,
    transaction_amount,
    reported_time,
    if(reported_time < TIMESTAMP '2024-02-01 00:00:00', 1, 0) AS previous_flag,
    is_fraud_flag
FROM labelled
