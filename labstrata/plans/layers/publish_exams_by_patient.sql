SELECT * FROM service_rows
