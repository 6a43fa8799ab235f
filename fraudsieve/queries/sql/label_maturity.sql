SELECT
    year_month,
    wait_days,
    count(*) AS fraud_count,
    sum(amount)::DOUBLE AS fraud_amount,
    count(*) FILTER (lag_days <= wait_days) AS known_count,
    sum(if(lag_days <= wait_days, amount, 0))::DOUBLE AS known_amount,
    known_count / fraud_count AS known_share
FROM (
    SELECT *, reported_time::DATE - transaction_time::DATE AS lag_days, unnest([0, 7, 30, 60, 90]) AS wait_days
    FROM labelled
    WHERE is_fraud_flag = 1
)
GROUP BY year_month, wait_days
