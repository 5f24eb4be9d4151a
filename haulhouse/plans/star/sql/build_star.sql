-- uses: star_dimensions, fact_trip, fact_maintenance
SELECT load_name, (SELECT count(*) FROM star_dimensions WHERE dimension = load_name) AS row_count
FROM unnest(['dim_task', 'dim_route', 'dim_workshop', 'dim_brand', 'dim_model', 'dim_truck', 'dim_period',
             'dim_age_band']) AS dimensions(load_name)
UNION ALL SELECT 'fact_maintenance', count(*) FROM fact_maintenance
UNION ALL SELECT 'fact_trip', count(*) FROM fact_trip
