SELECT
    transaction_time::DATE AS txn_date,
    count(*) AS message_count,
    count(*) FILTER (received_time > transaction_time + INTERVAL 24 HOUR) AS late_count,
    count(*) FILTER (merchant_zip IS NULL) AS missing_zip_count,
    count(*) FILTER (mode_name IS NULL) AS undocumented_mode_count
FROM (SELECT DISTINCT * FROM transaction_feed)
LEFT JOIN entry_modes USING (pos_entry_mode)
GROUP BY 1
