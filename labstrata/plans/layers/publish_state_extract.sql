SELECT * FROM service_rows WHERE cd_uf = 'SP'
