WITH driven AS (FROM trips WHERE ended_at > started_at)
SELECT this.trip_id, driver_id, max(earlier.ended_at) AS busy_until,
       (epoch_us(least(this.ended_at, busy_until)) - epoch_us(this.started_at)) // 1000000 AS overlap_seconds
FROM driven AS this JOIN driven AS earlier USING (driver_id)
WHERE (earlier.started_at, earlier.trip_id) < (this.started_at, this.trip_id)
GROUP BY this.trip_id, driver_id, this.started_at, this.ended_at
HAVING this.started_at < busy_until
