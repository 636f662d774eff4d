SELECT * EXCLUDE (file_name, delivered_on), delivered_on AS dt_carga FROM stage_records
