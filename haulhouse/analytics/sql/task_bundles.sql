-- Each frequent set, with the orders that contain it, is extended by one higher task at a time.
WITH RECURSIVE
items AS (SELECT DISTINCT order_id, task_id FROM order_tasks WHERE order_id IS NOT NULL AND task_id IS NOT NULL),
total AS (SELECT count(DISTINCT order_id) AS baskets FROM items),
contained(order_id, tasks) AS (
    SELECT order_id, [task_id] FROM items
    UNION ALL
    SELECT order_id, list_append(tasks, task_id) AS longer
    FROM contained JOIN items USING (order_id)
    WHERE task_id > tasks[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY longer) >= greatest(200, (FROM total))
)
SELECT array_to_string(tasks, ',') AS task_ids, len(tasks)::INT AS task_count, count(*) AS order_count,
       count(*) / (FROM total) AS support
FROM contained
WHERE len(tasks) > 1
GROUP BY tasks
