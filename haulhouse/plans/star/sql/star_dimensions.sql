-- uses: dim_period
SELECT 'dim_task' AS dimension, task_id::VARCHAR AS member, name AS label FROM repair_tasks
UNION ALL SELECT 'dim_route', route_id::VARCHAR, origin_city || ' / ' || destination_city FROM routes
UNION ALL SELECT 'dim_workshop', workshop_id::VARCHAR, name FROM workshops
UNION ALL SELECT DISTINCT 'dim_brand', brand, brand FROM truck_models WHERE brand IS NOT NULL
UNION ALL SELECT 'dim_model', model_id::VARCHAR, name FROM truck_models
UNION ALL SELECT 'dim_truck', truck_id::VARCHAR, plate FROM trucks
UNION ALL SELECT 'dim_period', period_id::VARCHAR, concat_ws(' / ', year, period, starts_on, ends_on) FROM dim_period
UNION ALL SELECT 'dim_age_band', * FROM (VALUES ('18-30', '18 / 30'), ('31-50', '31 / 50'), ('over 50', '50'))
