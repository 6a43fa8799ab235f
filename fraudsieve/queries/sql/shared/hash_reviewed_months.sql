-- The months under 280 reviews in hash order.
SELECT
    min(year(transaction_time))::INT AS txn_year,
    min(month(transaction_time))::INT AS txn_month,
    count(*) AS txn_count,
    sum(amount) AS turnover,
    sum(fraud_amount) AS fraud,
    sum(if(reviewed, 0, fraud_amount)) AS loss,
    sum(is_fraud_flag)::BIGINT AS fraud_count,
    count(*) FILTER (reviewed AND is_fraud_flag = 1) AS tp_count,
    count(*) FILTER (reviewed AND is_fraud_flag = 0) AS fp_count,
    (month_no - min(month_no) OVER ())::INT AS rel_month
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY month_no ORDER BY md5(event_id || '|42fish5454~'), event_id) <= 280 AS reviewed
    FROM labelled
)
GROUP BY month_no
