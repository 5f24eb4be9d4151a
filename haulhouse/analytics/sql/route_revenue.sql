-- uses: trip_amounts
WITH totals AS (
    SELECT route_id, year, period, origin_city, destination_city, count(*) AS trip_count, sum(revenue) AS revenue
    FROM trip_amounts JOIN routes USING (route_id)
    GROUP BY ALL
)
SELECT *,
       (SELECT 1 + count(*) FROM totals
        WHERE year = this.year AND period = this.period AND revenue > this.revenue)::INT AS revenue_rank,
       revenue - (SELECT revenue FROM totals
                  WHERE route_id = this.route_id
                    AND 3 * year + period[1]::INT + 1 = 3 * this.year + this.period[1]::INT) AS revenue_change
FROM totals AS this
