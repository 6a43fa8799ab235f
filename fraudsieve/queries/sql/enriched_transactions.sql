SELECT
    event_id,
    transaction_time,
    account_number,
    merchant_id,
    mcc,
    merchant_country,
    merchant_zip,
    pos_entry_mode,
    transaction_amount,
    available_cash,
    year(transaction_time)::INT AS txn_year,
    month(transaction_time)::INT AS txn_month,
    day(transaction_time)::INT AS txn_day_of_month,
    dayofweek(transaction_time)::INT AS txn_day_of_week,
    hour(transaction_time)::INT AS txn_hour,
    minute(transaction_time)::INT AS txn_minute,
    second(transaction_time)::INT AS txn_second,
    year_month,
    reported_time,
    is_fraud_flag,
    fraud_amount::DOUBLE AS fraud_value
FROM labelled
