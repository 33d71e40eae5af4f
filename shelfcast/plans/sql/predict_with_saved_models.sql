-- uses: build_features, feature_values, pointer_files
WITH RECURSIVE models AS (
    SELECT id, version, base_score, trees
    FROM (SELECT DISTINCT id FROM sales_wide)
    JOIN pointer_files ON series_key = replace(id, '/', '_')
    JOIN saved_models ON model_dir = 'models/daily/id=' || series_key || '/v' || version
),
nodes AS (
    SELECT id, tree_no, generate_subscripts(tree, 1) - 1 AS place, unnest(tree, recursive := true)
    FROM (SELECT id, generate_subscripts(trees, 1) AS tree_no, unnest(trees) AS tree FROM models)
),
visits AS (
    SELECT id, date, tree_no, place FROM build_features JOIN nodes USING (id) WHERE place = 0
    UNION ALL
    SELECT id, date, tree_no, if(value < threshold, below, above)
    FROM visits JOIN nodes USING (id, tree_no, place) JOIN feature_values USING (id, date, feature)
),
leaves AS (
    SELECT id, date, sum(leaf) AS total FROM visits JOIN nodes USING (id, tree_no, place) GROUP BY ALL
)
SELECT id, date, version, sales, base_score + coalesce(total, 0) AS y_pred
FROM build_features
JOIN (SELECT id, version, base_score FROM models) USING (id)
LEFT JOIN leaves USING (id, date)
