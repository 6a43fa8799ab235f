SELECT
    year_month,
    CASE
        WHEN available_cash IS NULL THEN 'unknown'
        WHEN transaction_amount <= available_cash THEN 'within'
        WHEN transaction_amount <= 2 * available_cash THEN 'over'
        ELSE 'far_over'
    END AS cash_band,
    count(*) AS txn_count,
    sum(amount)::DOUBLE AS txn_amount,
    count(reported_time) AS fraud_count,
    sum(fraud_amount)::DOUBLE AS fraud_amount,
    avg(is_fraud_flag) AS fraud_rate
FROM labelled
GROUP BY 1, 2
