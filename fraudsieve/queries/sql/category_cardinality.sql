SELECT feature, category_count
FROM (SELECT count(DISTINCT COLUMNS(*)) FROM transactions)
UNPIVOT (
    category_count FOR feature IN (account_number, merchant_id, mcc, merchant_country, merchant_zip, pos_entry_mode)
)
