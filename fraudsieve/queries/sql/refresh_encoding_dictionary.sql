WITH counted AS (
    SELECT feature, coalesce(category, 'NULL') AS category, count(*) AS new_count
    FROM (
        SELECT event_id, feature, category FROM history_categories
        UNION ALL
        SELECT DISTINCT event_id, feature, category
        FROM feed_categories SEMI JOIN current_messages USING (message_id) ANTI JOIN transactions USING (event_id)
    )
    GROUP BY 1, 2
)
SELECT
    feature,
    category,
    coalesce(row_count, 0) AS old_count,
    encoded AS old_encoded,
    new_count,
    sum(new_count) OVER (PARTITION BY feature ORDER BY new_count DESC, category)
        / sum(new_count) OVER (PARTITION BY feature) AS new_encoded
FROM counted LEFT JOIN full_dictionary USING (feature, category)
