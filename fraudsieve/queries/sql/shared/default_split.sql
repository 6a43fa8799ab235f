-- Every event's place in the default hash order, and its side of the 70/30 split.
SELECT
    event_id,
    row_number() OVER (
        ORDER BY md5(strftime(transaction_time, '%Y-%m-%d %H:%M:%S') || '|' || event_id || '|42fish'), event_id
    ) AS random_row_order,
    if(random_row_order <= floor(0.3::DOUBLE * count(*) OVER ()), 'validate', 'train') AS split
FROM transactions
