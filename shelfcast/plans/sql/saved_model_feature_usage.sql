WITH newest AS (
    SELECT * FROM saved_models
    QUALIFY model_dir = max(model_dir) OVER (PARTITION BY regexp_replace(model_dir, '/[^/]*$', ''))
),
nodes AS (
    SELECT model_dir, generate_subscripts(tree, 1) AS place, unnest(tree).feature AS feature
    FROM (SELECT model_dir, unnest(trees) AS tree FROM newest)
),
splits AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY model_dir) AS weight FROM nodes WHERE feature IS NOT NULL
)
SELECT feature,
    CASE
        WHEN starts_with(feature, 'lag_') OR starts_with(feature, 'roll_') THEN 'sales'
        WHEN contains(feature, 'price') THEN 'price'
        ELSE 'calendar'
    END AS feature_group,
    count(*) AS n_splits,
    count(*) FILTER (place = 1) AS n_root_splits,
    count(DISTINCT model_dir) AS n_models,
    count(*) / (SELECT count(*) FROM splits) AS split_share,
    sum(weight) / (SELECT count(DISTINCT model_dir) FROM splits) AS mean_model_share
FROM splits
GROUP BY feature
