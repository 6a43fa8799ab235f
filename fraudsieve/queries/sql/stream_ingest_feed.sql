SELECT * EXCLUDE (message_id, received_time), message_id, received_time FROM current_messages
