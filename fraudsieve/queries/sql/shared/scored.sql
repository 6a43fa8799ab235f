-- Every model's scored transactions, ranked within their month.
SELECT *, row_number() OVER (PARTITION BY model_name, month_no ORDER BY score DESC, event_id) AS score_rank
FROM (SELECT DISTINCT event_id, model_name, score FROM predictions)
JOIN labelled USING (event_id)
