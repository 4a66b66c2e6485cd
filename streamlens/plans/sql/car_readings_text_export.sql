-- Car readings as text lines joined by comma and blank.
SELECT car_id::VARCHAR || ', ' || coalesce(speed::VARCHAR, 'null') || ', ' || distance::VARCHAR
       || ', ' || epoch_ms::VARCHAR AS line
FROM car_readings
