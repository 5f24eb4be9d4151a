-- uses: dim_period
SELECT order_tasks.*, year, period, workshop_id, truck_id, model_id, brand
FROM order_tasks
JOIN dim_period ON ended_at >= starts_on::TIMESTAMP AND ended_at <= ends_on::TIMESTAMP
JOIN work_orders USING (order_id)
JOIN trucks USING (truck_id)
JOIN truck_models USING (model_id)
