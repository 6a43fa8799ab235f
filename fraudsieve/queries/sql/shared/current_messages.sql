-- Each event's message with the highest id.
SELECT * FROM transaction_feed QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY message_id DESC) = 1
