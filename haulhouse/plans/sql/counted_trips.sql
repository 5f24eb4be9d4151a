-- uses: trip_amounts
SELECT trip_amounts.*, plate, model_id
FROM trip_amounts JOIN trucks USING (truck_id) JOIN routes USING (route_id)
WHERE born_at IS NOT NULL
