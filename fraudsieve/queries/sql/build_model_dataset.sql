SELECT
    event_id,
    split,
    month(transaction_time)::INT AS txn_month,
    day(transaction_time)::INT AS txn_day_of_month,
    dayofweek(transaction_time)::INT AS txn_day_of_week,
    hour(transaction_time)::INT AS txn_hour,
    transaction_amount,
    available_cash,
    is_fraud_flag,
    encoded AS pos_entry_mode
FROM labelled
JOIN default_split USING (event_id)
LEFT JOIN train_dictionary ON category = coalesce(labelled.pos_entry_mode, 'NULL')
