SELECT
    coalesce(split, 'all') AS dataset,
    count(*) AS row_count,
    sum(is_fraud_flag)::BIGINT AS fraud_count,
    avg(is_fraud_flag) AS fraud_rate,
    max(transaction_amount) AS max_amount
FROM labelled JOIN default_split USING (event_id)
GROUP BY ROLLUP (split)
HAVING count(*) > 0
