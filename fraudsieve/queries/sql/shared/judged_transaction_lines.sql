-- The data lines of the transaction exports with their values, and why they are invalid if they are.
SELECT
    file_name,
    line_no,
    line_text,
    fields[list_position(header, 'eventId')] AS event_id,
    fields[list_position(header, 'transactionTime')] AS time_text,
    fields[list_position(header, 'accountNumber')] AS account_number,
    fields[list_position(header, 'merchantId')] AS merchant_id,
    fields[list_position(header, 'mcc')] AS mcc,
    fields[list_position(header, 'merchantCountry')] AS merchant_country,
    fields[list_position(header, 'merchantZip')] AS merchant_zip,
    fields[list_position(header, 'posEntryMode')] AS pos_entry_mode,
    fields[list_position(header, 'transactionAmount')] AS amount_text,
    fields[list_position(header, 'availableCash')] AS cash_text,
    try_strptime(time_text, ['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%d %H:%M:%S']) AS transaction_time,
    CASE
        WHEN len(fields) <> len(header) THEN 'field_count'
        WHEN event_id IS NULL OR account_number IS NULL OR time_text IS NULL OR amount_text IS NULL
            THEN 'missing_value'
        WHEN transaction_time IS NULL OR year(transaction_time) < 1 OR time_text NOT IN (
            strftime(transaction_time, '%Y-%m-%dT%H:%M:%SZ'), strftime(transaction_time, '%Y-%m-%d %H:%M:%S')
        ) THEN 'bad_time'
        WHEN NOT regexp_full_match(amount_text, '-?\d+(\.\d+)?') OR NOT regexp_full_match(cash_text, '-?\d+(\.\d+)?')
            THEN 'bad_number'
    END AS reason
FROM export_lines
WHERE export = 'transactions'
