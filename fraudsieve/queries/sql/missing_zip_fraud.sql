SELECT
    CASE WHEN merchant_zip IS NULL THEN 'absent' WHEN merchant_zip = '0' THEN 'zero' ELSE 'present' END AS zip_kind,
    pos_entry_mode,
    count(*) AS txn_count,
    count(DISTINCT merchant_id) AS merchant_count,
    count(reported_time) AS fraud_count,
    avg(is_fraud_flag) AS fraud_rate
FROM labelled
GROUP BY 1, 2
