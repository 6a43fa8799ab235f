SELECT
    event_id,
    transaction_time,
    reported_time,
    date_diff('hour', min(transaction_time) OVER (), transaction_time) AS hours_since_min,
    date_diff('month', transaction_time, reported_time) AS difference_months,
    date_diff('day', transaction_time, reported_time) AS difference_days,
    date_diff('hour', transaction_time, reported_time) AS difference_hours,
    date_diff('minute', transaction_time, reported_time) AS difference_minutes
FROM labelled
QUALIFY is_fraud_flag = 1
