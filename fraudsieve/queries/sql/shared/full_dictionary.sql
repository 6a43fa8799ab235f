-- The encodings of all categorical columns, fitted on all transactions.
SELECT
    *,
    sum(row_count) OVER (PARTITION BY feature ORDER BY row_count DESC, category)
        / sum(row_count) OVER (PARTITION BY feature) AS encoded
FROM (
    SELECT feature, coalesce(category, 'NULL') AS category, count(*) AS row_count FROM history_categories GROUP BY 1, 2
)
