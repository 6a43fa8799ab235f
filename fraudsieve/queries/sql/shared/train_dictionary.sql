-- The encoding of entry mode, fitted on the training side of the default split.
SELECT
    'pos_entry_mode' AS feature,
    *,
    sum(row_count) OVER (ORDER BY row_count DESC, category) / sum(row_count) OVER () AS encoded
FROM (
    SELECT coalesce(pos_entry_mode, 'NULL') AS category, count(*) AS row_count
    FROM transactions JOIN default_split USING (event_id)
    WHERE split = 'train'
    GROUP BY 1
)
