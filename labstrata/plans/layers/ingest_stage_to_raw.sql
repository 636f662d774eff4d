SELECT *, DATE '2024-10-22' AS dt_carga FROM latest_records
