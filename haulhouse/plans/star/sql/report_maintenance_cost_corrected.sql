-- uses: priced_tasks
SELECT plate, year, period, workshop, sum(labour_cost) AS labour_cost, sum(material_cost) AS material_cost,
       sum(labour_cost + material_cost) AS cost
FROM priced_tasks
GROUP BY ALL
