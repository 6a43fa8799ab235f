SELECT
    model_name,
    year_month,
    txn_count,
    turnover::DOUBLE AS txns_sum,
    fraud_count,
    fraud_count / txn_count AS fraud_proportion,
    fraud::DOUBLE AS full_fraud_sum,
    loss::DOUBLE AS fraud_loss_sum,
    random_loss AS random_investigations_fraud_loss_sum
FROM scored_months
