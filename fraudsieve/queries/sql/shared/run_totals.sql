-- Each model's totals on the validation side of each configured run.
SELECT
    run_id,
    model_name,
    sum(turnover)::DOUBLE AS turnover,
    sum(fraud)::DOUBLE AS fraud,
    sum(prevented)::DOUBLE AS prevented,
    sum(randomly_prevented) AS randomly_prevented
FROM (
    SELECT
        run_id,
        model_name,
        sum(amount) AS turnover,
        sum(fraud_amount) AS fraud,
        sum(if(score_rank <= monthly_capacity, fraud_amount, 0)) AS prevented,
        sum(fraud_amount)::DOUBLE * least(monthly_capacity, count(*)) / count(*) AS randomly_prevented
    FROM (
        SELECT
            *,
            row_number() OVER (PARTITION BY run_id, model_name, month_no ORDER BY score DESC, event_id) AS score_rank
        FROM (SELECT DISTINCT event_id, model_name, score FROM predictions)
        JOIN run_splits USING (event_id)
        WHERE held_out
    )
    GROUP BY run_id, model_name, month_no, monthly_capacity
)
GROUP BY run_id, model_name
