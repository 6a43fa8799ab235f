SELECT
    pos_entry_mode,
    mode_name,
    mode_name IS NOT NULL AS documented,
    count(event_id) AS txn_count,
    count(reported_time) AS fraud_count,
    coalesce(sum(fraud_amount), 0)::DOUBLE AS fraud_amount,
    avg(is_fraud_flag) AS fraud_rate
FROM labelled FULL JOIN entry_modes USING (pos_entry_mode)
GROUP BY 1, 2
