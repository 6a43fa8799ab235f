SELECT
    rel_month,
    100 * fraud::DOUBLE / nullif(turnover, 0) AS full_loss_pct,
    100 * loss::DOUBLE / nullif(turnover, 0) AS loss_after_review_pct,
    avg(loss::DOUBLE / nullif(turnover, 0)) OVER () AS mean_loss_fraction_after_review
FROM hash_reviewed_months
