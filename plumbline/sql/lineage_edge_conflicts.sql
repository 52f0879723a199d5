WITH sides AS (
  SELECT least(upper(trim(src)), upper(trim(dst))) AS table_a, greatest(upper(trim(src)), upper(trim(dst))) AS table_b,
    declared_by AS side, CASE WHEN upper(trim(src)) <= upper(trim(dst)) THEN 'A_TO_B' ELSE 'B_TO_A' END AS way, src || chr(0) || dst AS spelling
  FROM lineage_edges WHERE declared_by IN ('upstream', 'downstream')),
pairs AS (
  SELECT table_a, table_b,
    CASE count(DISTINCT way) FILTER (side = 'upstream') WHEN 2 THEN 'BOTH' ELSE min(way) FILTER (side = 'upstream') END AS upstream_direction,
    CASE count(DISTINCT way) FILTER (side = 'downstream') WHEN 2 THEN 'BOTH' ELSE min(way) FILTER (side = 'downstream') END AS downstream_direction,
    list_sort(list(DISTINCT spelling) FILTER (side = 'upstream')) AS u, list_sort(list(DISTINCT spelling) FILTER (side = 'downstream')) AS d
  FROM sides GROUP BY ALL)
SELECT table_a, table_b, upstream_direction, downstream_direction,
  CASE WHEN downstream_direction IS NULL THEN 'UPSTREAM_ONLY' WHEN upstream_direction IS NULL THEN 'DOWNSTREAM_ONLY'
    WHEN upstream_direction <> downstream_direction THEN 'DIRECTION' ELSE 'SPELLING' END AS conflict
FROM pairs WHERE u IS DISTINCT FROM d AND (upstream_direction IS DISTINCT FROM downstream_direction OR u <> d)
