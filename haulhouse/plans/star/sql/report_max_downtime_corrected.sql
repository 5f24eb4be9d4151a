-- uses: counted_downtimes
SELECT plate, year, period, max(days) AS max_downtime_days FROM counted_downtimes GROUP BY ALL
