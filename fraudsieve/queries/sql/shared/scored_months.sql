-- Each model's months under 120 reviews.
SELECT
    model_name,
    month_no,
    year_month,
    count(*) AS txn_count,
    sum(amount) AS turnover,
    sum(is_fraud_flag)::BIGINT AS fraud_count,
    sum(fraud_amount) AS fraud,
    sum(if(score_rank > 120, fraud_amount, 0)) AS loss,
    sum(fraud_amount)::DOUBLE * greatest(count(*) - 120, 0) / count(*) AS random_loss
FROM scored
GROUP BY model_name, month_no, year_month
