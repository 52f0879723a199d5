WITH RECURSIVE edges AS (
  SELECT DISTINCT upper(trim(src)) AS src, upper(trim(dst)) AS dst FROM lineage_edges WHERE declared_by = 'upstream'),
flagged AS (
  SELECT upper(trim(table_name)) AS node, count(DISTINCT finding_id) AS n, min(raised_at) AS first_raised
  FROM findings WHERE upper(trim(severity)) = 'CRITICAL' GROUP BY 1),
paths(root, node, distance) USING KEY (root, node) AS (
  SELECT node, node, 0 FROM flagged
  UNION
  SELECT p.root, e.dst, min(p.distance + 1) FROM paths p JOIN edges e ON e.src = p.node
  LEFT JOIN recurring.paths known ON known.root = p.root AND known.node = e.dst
  WHERE known.node IS NULL GROUP BY p.root, e.dst),
reach AS (SELECT p.* FROM paths p JOIN flagged f ON f.node = p.node),
roots AS (
  SELECT node FROM flagged f WHERE NOT EXISTS (
    SELECT 1 FROM reach r WHERE r.node = f.node AND r.root <> f.node
    AND NOT EXISTS (SELECT 1 FROM reach back WHERE back.root = f.node AND back.node = r.root)))
SELECT r.node AS table_name, r.root AS root_table, r.distance, f.n AS root_findings, f.first_raised AS root_first_raised
FROM reach r JOIN roots ON roots.node = r.root JOIN flagged f ON f.node = r.root
