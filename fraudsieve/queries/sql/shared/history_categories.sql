-- Every transaction once per categorical column.
SELECT event_id, feature, category
FROM transactions
UNPIVOT INCLUDE NULLS (
    category FOR feature IN (account_number, merchant_id, mcc, merchant_country, merchant_zip, pos_entry_mode)
)
