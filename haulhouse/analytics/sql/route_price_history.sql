-- Within a run, a trip's place on the route and its place among that price's trips differ by a constant.
SELECT route_id, row_number() OVER runs AS version, route_price AS price, min(started_at) AS valid_from,
       lead(min(started_at)) OVER runs AS valid_to, count(*) AS trip_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY route_id ORDER BY started_at, trip_id) AS place,
           row_number() OVER (PARTITION BY route_id, route_price ORDER BY started_at, trip_id) AS place_at_price
    FROM trips
    WHERE route_id IS NOT NULL
)
GROUP BY route_id, route_price, place - place_at_price
WINDOW runs AS (PARTITION BY route_id ORDER BY min(place))
