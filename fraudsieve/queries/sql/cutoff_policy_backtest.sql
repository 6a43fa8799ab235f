WITH queues AS (
    SELECT model_name, month_no, year_month, min(score) AS lowest_score, sum(fraud_amount) AS prevented
    FROM scored
    WHERE score_rank <= 120
    GROUP BY 1, 2, 3
),
policy AS (
    SELECT this.*, earlier.lowest_score AS cutoff
    FROM queues this
    JOIN queues earlier ON earlier.model_name = this.model_name AND earlier.month_no = this.month_no - 1
),
alerts AS (
    SELECT
        model_name,
        month_no,
        fraud_amount,
        row_number() OVER (PARTITION BY model_name, month_no ORDER BY transaction_time, event_id) AS arrival
    FROM scored JOIN policy USING (model_name, month_no)
    WHERE score >= cutoff
)
SELECT
    model_name,
    year_month,
    cutoff,
    count(arrival) AS alert_count,
    count(*) FILTER (arrival <= 120) AS reviewed_count,
    sum(if(arrival <= 120, fraud_amount, 0))::DOUBLE AS prevented_fraud_loss,
    prevented::DOUBLE AS hindsight_prevented_fraud_loss
FROM policy LEFT JOIN alerts USING (model_name, month_no)
GROUP BY model_name, year_month, cutoff, prevented
