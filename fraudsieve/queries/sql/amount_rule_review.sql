SELECT
    year_month,
    count(*) AS txn_count,
    sum(fraud_amount)::DOUBLE AS full_fraud_sum,
    sum(if(amount_rank <= 400, fraud_amount, 0))::DOUBLE AS prevented_fraud_loss,
    full_fraud_sum * least(400, txn_count) / txn_count AS baseline_prevented_fraud_loss,
    prevented_fraud_loss / nullif(baseline_prevented_fraud_loss, 0) AS relative_prevented_loss
FROM (SELECT *, row_number() OVER (PARTITION BY month_no ORDER BY amount DESC, event_id) AS amount_rank FROM labelled)
GROUP BY year_month
