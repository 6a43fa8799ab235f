SELECT model_name, year_month, score_rank::INT AS review_rank, event_id, score, transaction_amount
FROM scored
WHERE score_rank <= 120
