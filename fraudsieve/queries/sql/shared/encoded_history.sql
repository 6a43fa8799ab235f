-- Every transaction's categories, encoded with the dictionary of all transactions.
SELECT
    event_id,
    max(encoded) FILTER (d.feature = 'account_number') AS account_number,
    max(encoded) FILTER (d.feature = 'merchant_id') AS merchant_id,
    max(encoded) FILTER (d.feature = 'mcc') AS mcc,
    max(encoded) FILTER (d.feature = 'merchant_country') AS merchant_country,
    max(encoded) FILTER (d.feature = 'merchant_zip') AS merchant_zip,
    max(encoded) FILTER (d.feature = 'pos_entry_mode') AS pos_entry_mode
FROM history_categories c
JOIN full_dictionary d ON d.feature = c.feature AND d.category = coalesce(c.category, 'NULL')
GROUP BY event_id
