SELECT event_id, random_row_order, split FROM default_split
