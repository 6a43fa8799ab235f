SELECT
    run_id,
    year_month,
    count(*) FILTER (NOT held_out) AS train_count,
    count(*) FILTER (held_out) AS validate_count,
    count(reported_time) FILTER (NOT held_out) AS train_fraud_count,
    count(reported_time) FILTER (held_out) AS validate_fraud_count,
    sum(if(held_out, 0, fraud_amount))::DOUBLE AS train_fraud_amount,
    sum(if(held_out, fraud_amount, 0))::DOUBLE AS validate_fraud_amount
FROM run_splits
GROUP BY run_id, year_month
