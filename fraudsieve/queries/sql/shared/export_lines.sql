-- The data lines of both exports, each with its fields and its file's header. Broken quoting gives no fields.
SELECT *, first(fields) OVER (PARTITION BY export, file_name ORDER BY line_no) AS header
FROM (
    SELECT
        *,
        regexp_replace(line_text, '\r$', '') || ',' AS record,
        if(
            regexp_full_match(record, '(("([^"]|"")*"|[^",]*),)*'),
            [
                nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
                FOR field IN regexp_extract_all(record, '("(?:[^"]|"")*"|[^",]*),', 1)
            ],
            []
        ) AS fields
    FROM (
        SELECT 'transactions' AS export, file_name, line_no, line_text FROM transaction_csv_lines
        UNION ALL
        SELECT 'reports', file_name, line_no, line_text FROM report_csv_lines
    )
)
QUALIFY line_no > 1
