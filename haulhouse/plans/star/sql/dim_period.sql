SELECT DISTINCT (year * 10 + number)::BIGINT AS period_id, year::INT AS year, number || 'Q' AS period,
       make_date(year, number * 4 - 3, 1) AS starts_on, last_day(make_date(year, number * 4, 1)) AS ends_on
FROM (SELECT year(started_at) AS year, (month(started_at) + 3) // 4 AS number FROM trips)
