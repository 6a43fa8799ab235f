SELECT
    model_name,
    year_month,
    count(*) FILTER (score_rank <= 120) AS caught_count,
    sum(if(score_rank <= 120, amount, 0))::DOUBLE AS prevented_fraud_loss,
    count(*) FILTER (score_rank > 120) AS missed_count,
    sum(if(score_rank > 120, amount, 0))::DOUBLE AS fraud_loss
FROM scored
WHERE is_fraud_flag = 1
GROUP BY model_name, year_month
