SELECT
    model_name,
    event_id,
    year_month,
    score_rank,
    if(score_rank <= 120, if(is_fraud_flag = 1, 'TP', 'FP'), if(is_fraud_flag = 1, 'FN', 'TN')) AS txn_classification
FROM scored
