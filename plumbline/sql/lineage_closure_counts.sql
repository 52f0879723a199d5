-- Ancestors and descendants of every node over all edges (cycle-safe recursion).
WITH RECURSIVE e AS (SELECT DISTINCT upper(trim(src)) AS src, upper(trim(dst)) AS dst FROM lineage_edges),
n AS (SELECT src AS node FROM e UNION SELECT dst FROM e),
r(source, node) AS (SELECT src, dst FROM e UNION SELECT r.source, e.dst FROM r JOIN e ON r.node = e.src),
p AS (SELECT * FROM r WHERE source <> node)
SELECT n.node, (SELECT COUNT(*) FROM p WHERE p.node = n.node) AS ancestor_count,
       (SELECT COUNT(*) FROM p WHERE p.source = n.node) AS descendant_count
FROM n
