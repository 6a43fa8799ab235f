WITH linked AS (
    SELECT 'fraud_reports' AS table_name, event_id, count(*) AS copies, count(DISTINCT r) AS versions
    FROM fraud_reports r GROUP BY event_id
    UNION ALL
    SELECT 'predictions', event_id, count(*), count(DISTINCT p) FROM predictions p GROUP BY event_id
    UNION ALL
    SELECT 'transaction_feed', event_id, count(*), count(DISTINCT f) FROM transaction_feed f GROUP BY event_id
)
SELECT
    table_name,
    coalesce(sum(copies), 0)::BIGINT AS row_count,
    coalesce(sum(copies - versions), 0)::BIGINT AS repeated_row_count,
    count(copies) AS event_count,
    count(*) FILTER (versions > 1) AS multi_row_event_count,
    count(copies) - count(transaction_time) AS unmatched_event_count,
    (SELECT count(*) FROM transactions) - count(transaction_time) AS uncovered_txn_count
FROM (VALUES ('fraud_reports'), ('predictions'), ('transaction_feed')) AS audited (table_name)
LEFT JOIN linked USING (table_name)
LEFT JOIN transactions USING (event_id)
GROUP BY table_name
