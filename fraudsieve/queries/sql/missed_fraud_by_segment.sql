SELECT
    model_name,
    pos_entry_mode,
    mcc,
    count(*) AS txn_count,
    count(*) FILTER (score_rank <= 120) AS reviewed_count,
    count(reported_time) FILTER (score_rank <= 120) AS caught_count,
    sum(if(score_rank <= 120, fraud_amount, 0))::DOUBLE AS prevented_amount,
    count(reported_time) FILTER (score_rank > 120) AS missed_count,
    sum(if(score_rank > 120, fraud_amount, 0))::DOUBLE AS missed_amount
FROM scored
GROUP BY model_name, pos_entry_mode, mcc
