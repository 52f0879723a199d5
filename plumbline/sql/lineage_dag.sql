-- Every node with layer, parent count and child count over upstream-declared edges.
WITH e AS (SELECT DISTINCT upper(trim(src)) AS src, upper(trim(dst)) AS dst FROM lineage_edges WHERE declared_by = 'upstream'),
n AS (SELECT upper(trim(src)) AS node FROM lineage_edges UNION SELECT upper(trim(dst)) FROM lineage_edges)
SELECT n.node, split_part(n.node, '.', 1) AS layer,
       (SELECT COUNT(DISTINCT src) FROM e WHERE e.dst = n.node) AS parent_count,
       (SELECT COUNT(DISTINCT dst) FROM e WHERE e.src = n.node) AS child_count
FROM n
