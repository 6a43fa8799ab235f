SELECT
    dataset,
    share::DOUBLE AS share,
    round_even(400 * share, 0)::INT AS monthly_capacity,
    month_count::INT AS month_count,
    row_count / month_count AS average_txn_count,
    400 * share / average_txn_count AS reviews_per_txn
FROM (
    SELECT
        coalesce(split, 'all') AS dataset,
        CASE split WHEN 'train' THEN 0.7 WHEN 'validate' THEN 0.3 ELSE 1 END AS share,
        count(*) AS row_count,
        count(DISTINCT date_trunc('month', transaction_time)) AS month_count
    FROM transactions JOIN default_split USING (event_id)
    GROUP BY ROLLUP (split)
    HAVING count(*) > 0
)
