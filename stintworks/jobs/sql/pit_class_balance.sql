-- uses: pit_training_set
WITH sizes AS (
    SELECT pitted_this_lap, count(lap_id) AS row_count,
           count(*) FILTER (split_name = 'train') AS train_rows
    FROM (VALUES (0), (1)) classes(pitted_this_lap)
    LEFT JOIN pit_training_set USING (pitted_this_lap)
    GROUP BY ALL
)
SELECT pitted_this_lap, row_count, 100 * row_count / nullif(sum(row_count) OVER (), 0) AS share_pct,
       train_rows, sum(train_rows) OVER () / nullif(2 * train_rows, 0) AS balanced_weight,
       CASE pitted_this_lap
           WHEN 0 THEN 1
           ELSE lag(train_rows) OVER (ORDER BY pitted_this_lap) / nullif(train_rows, 0)
       END AS boosting_weight
FROM sizes
