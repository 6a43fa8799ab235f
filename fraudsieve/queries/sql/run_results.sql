SELECT
    run_id,
    model_name,
    turnover AS full_txns_amount,
    fraud AS full_fraud,
    prevented AS prevented_fraud_loss,
    randomly_prevented AS baseline_prevented_fraud_loss,
    prevented / nullif(randomly_prevented, 0) AS relative_prevented_loss
FROM run_totals
