SELECT
    model_name,
    metric,
    count(*)::INT AS run_count,
    avg(figure) AS mean_value,
    if(stddev_pop(figure) < 1e-9, 0, stddev_pop(figure)) AS sd_value
FROM (
    SELECT
        model_name,
        fraud / nullif(turnover, 0) AS fraud_share,
        (fraud - randomly_prevented) / nullif(turnover, 0) AS share_after_random,
        randomly_prevented / nullif(fraud, 0) AS random_reduction,
        prevented / nullif(fraud, 0) AS model_reduction
    FROM run_totals
)
UNPIVOT (figure FOR metric IN (fraud_share, share_after_random, random_reduction, model_reduction))
GROUP BY model_name, metric
