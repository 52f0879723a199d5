-- Affected rows per finding type and severity.
SELECT check_type, COALESCE(upper(trim(severity)), 'UNKNOWN') AS severity, COUNT(*) AS finding_count,
       COALESCE(SUM(affected_rows), 0) AS affected_rows
FROM (SELECT DISTINCT * FROM findings) GROUP BY 1, 2
