-- Every transaction with its first dated report. Money is decimal, so that sums are exact.
SELECT
    t.*,
    year(transaction_time) * 12 + month(transaction_time) AS month_no,
    year(transaction_time) || '_' || month(transaction_time) AS year_month,
    r.reported_time,
    (r.reported_time IS NOT NULL)::INT AS is_fraud_flag,
    transaction_amount::DECIMAL(18, 2) AS amount,
    if(r.reported_time IS NULL, 0, transaction_amount)::DECIMAL(18, 2) AS fraud_amount
FROM transactions t
LEFT JOIN (SELECT event_id, min(reported_time) AS reported_time FROM fraud_reports GROUP BY event_id) r
    USING (event_id)
