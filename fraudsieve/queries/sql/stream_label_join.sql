SELECT
    event_id,
    transaction_time,
    transaction_amount,
    min(reported_time) AS reported_time,
    (count(reported_time) > 0)::INT AS is_fraud_flag
FROM current_messages LEFT JOIN fraud_reports USING (event_id)
GROUP BY 1, 2, 3
