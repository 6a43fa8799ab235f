SELECT
    model_name,
    120 AS monthly_investigative_capacity,
    avg(fraud_count) AS average_fraud_count,
    avg(txn_count) AS average_txn_count,
    string_agg(year_month, ',' ORDER BY month_no) AS month_list,
    sum(turnover)::DOUBLE AS full_txns_amount,
    sum(fraud)::DOUBLE AS full_fraud,
    sum(loss)::DOUBLE AS fraud_loss,
    sum(random_loss) AS baseline_fraud_loss,
    sum(fraud - loss)::DOUBLE AS prevented_fraud_loss,
    full_fraud - baseline_fraud_loss AS baseline_prevented_fraud_loss,
    prevented_fraud_loss / nullif(baseline_prevented_fraud_loss, 0) AS relative_prevented_loss
FROM scored_months
GROUP BY model_name
