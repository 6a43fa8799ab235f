SELECT
    coalesce(sum(fraud), 0)::DOUBLE AS full_fraud_amount,
    coalesce(sum(loss), 0)::DOUBLE AS fraud_amount_after_review,
    coalesce(sum(loss - fraud), 0)::DOUBLE AS delta_amount,
    100 * delta_amount / nullif(full_fraud_amount, 0) AS change_pct
FROM hash_reviewed_months
