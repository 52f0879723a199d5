-- Distinct findings, critical and warning counts.
SELECT COUNT(DISTINCT finding_id) AS total_findings,
       COUNT(DISTINCT finding_id) FILTER (WHERE upper(trim(severity)) = 'CRITICAL') AS critical,
       COUNT(DISTINCT finding_id) FILTER (WHERE upper(trim(severity)) = 'WARNING') AS warning
FROM findings
