-- uses: merge_feed_into_history, calendar_days
WITH labels AS (
    SELECT d, if(row_number() OVER (PARTITION BY date ORDER BY length(d), d) = 1, date, NULL) AS date,
        row_number() OVER (ORDER BY calendar_days.date, length(d), d) AS place
    FROM calendar_days
    WHERE calendar_days.date BETWEEN (SELECT min(date) FROM merge_feed_into_history)
        AND (SELECT max(date) FROM merge_feed_into_history)
),
grid AS (
    SELECT id, unnest((SELECT list(labels) FROM labels), recursive := true)
    FROM (SELECT DISTINCT id FROM merge_feed_into_history)
)
SELECT id,
    arg_min(d, place) AS first_d,
    arg_max(d, place) AS last_d,
    count(sales)::INT AS filled_cells,
    string_agg(coalesce(sales::VARCHAR, ''), ',' ORDER BY place) AS cells
FROM grid LEFT JOIN merge_feed_into_history USING (id, date)
GROUP BY id
