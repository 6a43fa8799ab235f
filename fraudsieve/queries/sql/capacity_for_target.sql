SELECT
    model_name,
    target_pct,
    min(score_rank) AS monthly_capacity,
    arg_min(prevented, score_rank)::DOUBLE AS prevented_fraud_loss,
    max(fraud)::DOUBLE AS full_fraud
FROM (
    SELECT
        model_name,
        score_rank,
        sum(fraud_amount) OVER (PARTITION BY model_name ORDER BY score_rank) AS prevented,
        sum(fraud_amount) OVER (PARTITION BY model_name) AS fraud,
        unnest([50, 70, 90]) AS target_pct
    FROM scored
)
WHERE fraud > 0 AND prevented * 100 >= fraud * target_pct
GROUP BY model_name, target_pct
