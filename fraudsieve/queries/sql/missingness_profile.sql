SELECT
    feature,
    row_count,
    row_count - present AS missing_count,
    100 * (row_count - present) / nullif(row_count, 0) AS missing_pct
FROM (
    UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM transactions)
    ON COLUMNS(* EXCLUDE (row_count)) INTO NAME feature VALUE present
)
