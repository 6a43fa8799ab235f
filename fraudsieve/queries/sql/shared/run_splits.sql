-- Every labelled transaction once per configured run, with its side of that run's split.
SELECT
    l.*,
    run_id,
    monthly_capacity,
    row_number() OVER (
        PARTITION BY run_id
        ORDER BY md5(strftime(transaction_time, '%Y-%m-%d %H:%M:%S') || '|' || event_id || '|' || run_id), event_id
    ) <= floor(validate_fraction * count(*) OVER (PARTITION BY run_id)) AS held_out
FROM (SELECT *, unnest((SELECT list(run_id) FROM run_configs)) AS salt FROM labelled) l
JOIN run_configs ON run_id = salt
