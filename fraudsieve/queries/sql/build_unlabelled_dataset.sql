SELECT
    event_id,
    month(transaction_time)::INT AS txn_month,
    day(transaction_time)::INT AS txn_day_of_month,
    dayofweek(transaction_time)::INT AS txn_day_of_week,
    hour(transaction_time)::INT AS txn_hour,
    transaction_amount,
    available_cash,
    -1 AS is_fraud_flag,
    e.pos_entry_mode
FROM transactions JOIN encoded_history e USING (event_id)
