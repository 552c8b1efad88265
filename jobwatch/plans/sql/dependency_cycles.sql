-- Names on a cycle with their strongly connected group.
WITH c AS (${DEPENDENCY_CLOSURE})
SELECT a.ancestor AS job_name, min(a.descendant) AS group_id, count(*) AS group_size
FROM c a JOIN c b ON a.ancestor = b.descendant AND a.descendant = b.ancestor
WHERE a.ancestor IN (SELECT ancestor FROM c WHERE ancestor = descendant)
GROUP BY 1
