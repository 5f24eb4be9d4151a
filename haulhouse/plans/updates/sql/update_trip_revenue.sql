-- uses: fact_trip
SELECT *, if(revenue = 0, 'unchanged', 'updated') AS action FROM fact_trip
