-- Findings per normalised severity.
SELECT COALESCE(upper(trim(severity)), 'UNKNOWN') AS severity, COUNT(*) AS finding_count
FROM (SELECT DISTINCT * FROM findings) GROUP BY 1
