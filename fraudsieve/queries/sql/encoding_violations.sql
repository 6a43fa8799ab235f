SELECT feature, category, count(DISTINCT event_id) AS event_count, min(received_time) AS first_received_time
FROM (SELECT * REPLACE (coalesce(category, 'NULL') AS category) FROM feed_categories)
ANTI JOIN full_dictionary USING (feature, category)
GROUP BY feature, category
