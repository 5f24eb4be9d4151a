-- uses: accepted_orders
SELECT ordered_at, status, truck.plate, truck.engine_no, truck.brand, workshop.name AS workshop_name,
       workshop.email AS workshop_email, workshop.phone AS workshop_phone
FROM accepted_orders
