WITH delivered AS (
    SELECT * EXCLUDE (message_id, received_time) FROM current_messages
),
changed AS (
    SELECT * FROM delivered EXCEPT SELECT * FROM transactions
)
SELECT *, 'unchanged' AS change_kind FROM transactions ANTI JOIN changed USING (event_id)
UNION ALL
SELECT *, if(event_id IN (SELECT event_id FROM transactions), 'updated', 'inserted') FROM changed
