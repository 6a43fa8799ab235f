SELECT
    txn_year,
    txn_month,
    txn_count,
    turnover::DOUBLE AS full_txn_amount,
    fraud::DOUBLE AS fraud_txn_amount,
    loss::DOUBLE AS fraud_txn_amount_after_random_investigation,
    fraud_count,
    tp_count,
    fp_count,
    rel_month
FROM hash_reviewed_months
