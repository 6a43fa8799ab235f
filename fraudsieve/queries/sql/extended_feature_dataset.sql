SELECT
    event_id,
    year(transaction_time)::INT AS txn_year,
    month(transaction_time)::INT AS txn_month,
    dayofweek(transaction_time)::INT AS txn_day_of_week,
    hour(transaction_time)::INT AS txn_hour,
    minute(transaction_time)::INT AS txn_minute,
    second(transaction_time)::INT AS txn_second,
    transaction_amount,
    available_cash,
    e.mcc,
    e.pos_entry_mode,
    is_fraud_flag,
    (
        10 * row_number() OVER (ORDER BY md5(event_id || '|76yg6acbvbj92piyh'), event_id) < 3 * count(*) OVER ()
    )::INT AS is_test_flag
FROM labelled JOIN encoded_history e USING (event_id)
