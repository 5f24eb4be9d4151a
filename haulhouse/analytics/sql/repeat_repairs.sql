WITH repairs AS (
    FROM order_tasks JOIN work_orders USING (order_id)
    WHERE task_id IS NOT NULL AND truck_id IS NOT NULL AND workshop_id IS NOT NULL
)
SELECT workshop_id, task_id, count(*) AS execution_count,
       count(*) FILTER (EXISTS (
           FROM repairs
           WHERE truck_id = this.truck_id AND task_id = this.task_id AND order_id <> this.order_id
             AND started_at > this.ended_at AND started_at <= this.ended_at + INTERVAL 720 HOUR
       )) AS repeated_count,
       repeated_count / execution_count AS repeat_rate
FROM repairs AS this
GROUP BY workshop_id, task_id
