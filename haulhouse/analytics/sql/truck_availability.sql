-- uses: task_dates
SELECT truck_id, year(first_day)::INT AS year, (month(first_day) + 3) // 4 || 'Q' AS period,
       count(DISTINCT work_date)::INT AS down_days,
       ((first_day + INTERVAL 4 MONTH)::DATE - first_day)::INT AS period_days,
       (period_days - down_days) / period_days AS availability
FROM (SELECT *, make_date(year(work_date), (month(work_date) - 1) // 4 * 4 + 1, 1) AS first_day FROM task_dates)
WHERE truck_id IS NOT NULL
GROUP BY truck_id, first_day
