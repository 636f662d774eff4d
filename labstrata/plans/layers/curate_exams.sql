SELECT 'hot' AS zone, * FROM valid_exams
UNION ALL
SELECT DISTINCT 'rejected', * EXCLUDE (valid) FROM checked_exams WHERE NOT valid
