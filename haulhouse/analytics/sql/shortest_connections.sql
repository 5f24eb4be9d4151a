WITH RECURSIVE
links AS (
    SELECT origin_city, destination_city, min(km) AS direct_km
    FROM routes SEMI JOIN trips USING (route_id)
    WHERE km > 0
    GROUP BY ALL
),
paths(origin_city, destination_city, cost) USING KEY (origin_city, destination_city) AS (
    SELECT origin_city, destination_city, [direct_km, 1]::BIGINT[] FROM links
    UNION ALL
    SELECT paths.origin_city, links.destination_city, min([paths.cost[1] + direct_km, paths.cost[2] + 1]) AS offer
    FROM paths
    JOIN links ON links.origin_city = paths.destination_city
    LEFT JOIN recurring.paths AS known
      ON known.origin_city = paths.origin_city AND known.destination_city = links.destination_city
    GROUP BY paths.origin_city, links.destination_city, known.cost
    HAVING known.cost IS NULL OR offer < known.cost
)
SELECT origin_city, destination_city, cost[1] AS km, cost[2]::INT AS legs, direct_km
FROM paths LEFT JOIN links USING (origin_city, destination_city)
WHERE origin_city <> destination_city
