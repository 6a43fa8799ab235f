SELECT
    model_name,
    count(*)::INT AS run_count,
    avg(ratio) AS mean_ratio,
    if(stddev_pop(ratio) < 1e-9, 0, stddev_pop(ratio)) AS sd_ratio
FROM (SELECT model_name, prevented / randomly_prevented AS ratio FROM run_totals WHERE randomly_prevented <> 0)
GROUP BY model_name
