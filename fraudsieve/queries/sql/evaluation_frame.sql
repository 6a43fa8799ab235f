SELECT model_name, event_id, score, is_fraud_flag, transaction_time, transaction_amount FROM scored
