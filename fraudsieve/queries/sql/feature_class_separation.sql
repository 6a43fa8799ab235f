WITH texts AS (
    SELECT
        is_fraud_flag,
        account_number,
        merchant_id,
        mcc,
        merchant_country,
        merchant_zip,
        pos_entry_mode,
        available_cash::DECIMAL(18, 2)::VARCHAR AS available_cash,
        month(transaction_time)::VARCHAR AS txn_month,
        day(transaction_time)::VARCHAR AS txn_day_of_month,
        dayofweek(transaction_time)::VARCHAR AS txn_day_of_week,
        hour(transaction_time)::VARCHAR AS txn_hour
    FROM labelled
),
shares AS (
    SELECT
        feature,
        sum(is_fraud_flag) / nullif(sum(sum(is_fraud_flag)) OVER (PARTITION BY feature), 0) AS fraud_share,
        sum(1 - is_fraud_flag) / nullif(sum(sum(1 - is_fraud_flag)) OVER (PARTITION BY feature), 0) AS honest_share
    FROM texts
    UNPIVOT INCLUDE NULLS (category FOR feature IN (COLUMNS(* EXCLUDE (is_fraud_flag))))
    GROUP BY feature, category
)
SELECT feature, count(*) AS category_count, sum(abs(fraud_share - honest_share)) / 2 AS separation
FROM shares
GROUP BY feature
