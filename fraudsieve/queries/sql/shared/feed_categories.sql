-- Every feed row once per categorical column.
SELECT message_id, received_time, event_id, feature, category
FROM transaction_feed
UNPIVOT INCLUDE NULLS (
    category FOR feature IN (account_number, merchant_id, mcc, merchant_country, merchant_zip, pos_entry_mode)
)
