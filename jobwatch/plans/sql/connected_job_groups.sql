-- Catalog names and graph nodes grouped by links in either direction.
WITH RECURSIVE c AS (${DEPENDENCY_CLOSURE}),
links AS (
  SELECT ancestor AS a, descendant AS b FROM c WHERE distance = 1
  UNION SELECT descendant, ancestor FROM c WHERE distance = 1
),
nodes AS (
  SELECT job_name AS node FROM job_catalog WHERE job_name IS NOT NULL
  UNION SELECT ancestor FROM c UNION SELECT descendant FROM c
),
reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT r.node, l.b FROM reach r JOIN links l ON r.other = l.a
),
groups AS (SELECT node, min(other) AS group_id FROM reach GROUP BY 1)
SELECT node AS job_name, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
