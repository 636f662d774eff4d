SELECT 'hot' AS zone, * FROM valid_patients
UNION ALL
SELECT DISTINCT 'rejected', * EXCLUDE (valid) FROM checked_patients WHERE NOT valid
