SELECT
    count(*) AS record_count,
    count(*) FILTER (lag_hours < 0) AS invalid_count,
    count(*) FILTER (lag_hours < 0 AND transaction_time::DATE = reported_time::DATE) AS same_day_invalid_count,
    min(lag_hours) AS min_lag_hours,
    max(lag_hours) AS max_lag_hours
FROM (SELECT *, date_diff('hour', transaction_time, reported_time) AS lag_hours FROM labelled WHERE is_fraud_flag = 1)
