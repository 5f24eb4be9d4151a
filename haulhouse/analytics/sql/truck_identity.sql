WITH RECURSIVE
fitted AS (
    SELECT DISTINCT camion_patente AS plate, camion_nro_chasis AS chassis_no, camion_nro_motor AS engine_no
    FROM fleet_master
    WHERE plate IS NOT NULL
),
links AS (
    SELECT one.plate, other.plate AS linked FROM fitted AS one JOIN fitted AS other USING (chassis_no)
    UNION
    SELECT one.plate, other.plate FROM fitted AS one JOIN fitted AS other USING (engine_no)
),
reached(plate, member) AS (
    SELECT plate, plate FROM fitted
    UNION
    SELECT reached.plate, linked FROM reached JOIN links ON links.plate = member
)
SELECT plate, min(member) AS group_plate, count(DISTINCT member) AS group_size FROM reached GROUP BY ALL
