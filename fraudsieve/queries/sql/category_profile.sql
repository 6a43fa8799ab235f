SELECT feature, category, count(DISTINCT event_id) AS distinct_per_cat_count, count(*) AS per_cat_count
FROM (
    SELECT event_id, feature, category FROM history_categories
    UNION ALL
    SELECT event_id, feature, category FROM feed_categories
)
GROUP BY feature, category
