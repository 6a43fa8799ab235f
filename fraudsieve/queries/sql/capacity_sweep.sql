WITH reviews AS (
    SELECT model_name, is_fraud_flag, fraud_amount, unnest(range(score_rank, 401)) AS capacity
    FROM scored
    WHERE score_rank <= 400
),
by_score AS (
    SELECT
        model_name,
        capacity,
        count(*) AS reviewed_count,
        sum(is_fraud_flag)::BIGINT AS caught_count,
        sum(fraud_amount)::DOUBLE AS prevented_fraud_loss
    FROM reviews
    GROUP BY 1, 2
),
at_random AS (
    SELECT model_name, capacity, sum(fraud::DOUBLE * least(capacity, txn_count) / txn_count) AS prevented
    FROM (SELECT *, unnest(range(1, 401)) AS capacity FROM scored_months)
    GROUP BY 1, 2
)
SELECT
    model_name,
    capacity::INT AS monthly_capacity,
    reviewed_count,
    caught_count,
    prevented_fraud_loss,
    prevented AS baseline_prevented_fraud_loss
FROM by_score JOIN at_random USING (model_name, capacity)
