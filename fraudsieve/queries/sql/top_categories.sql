SELECT
    feature,
    row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category NULLS FIRST)::INT AS category_rank,
    category,
    count(*) AS per_cat_count
FROM history_categories
GROUP BY feature, category
QUALIFY category_rank <= 10
