SELECT
    event_id,
    year_month,
    row_number() OVER (PARTITION BY month_no ORDER BY md5(event_id || '|42fish5454~'), event_id) AS review_rank,
    if(review_rank <= 280, if(is_fraud_flag = 1, 'TP', 'FP'), if(is_fraud_flag = 1, 'FN', 'TN')) AS txn_classification
FROM labelled
