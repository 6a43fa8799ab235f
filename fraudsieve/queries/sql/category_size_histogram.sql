WITH sizes AS (
    SELECT feature, count(*) AS size FROM history_categories GROUP BY feature, category
),
ranges AS (
    SELECT
        feature,
        (min(size) - if(min(size) = max(size), 0.5, 0))::DOUBLE AS low,
        (max(size) + if(min(size) = max(size), 0.5, 0))::DOUBLE AS high
    FROM sizes
    GROUP BY feature
),
counted AS (
    SELECT feature, least(19, floor(20 * (size - low) / (high - low))) AS bin, count(*) AS category_count
    FROM sizes JOIN ranges USING (feature)
    GROUP BY 1, 2
)
SELECT
    feature,
    bin::INT AS bin,
    low + bin * (high - low) / 20 AS bin_low,
    low + (bin + 1) * (high - low) / 20 AS bin_high,
    coalesce(category_count, 0) AS category_count
FROM (SELECT *, unnest(range(20)) AS bin FROM ranges)
LEFT JOIN counted USING (feature, bin)
