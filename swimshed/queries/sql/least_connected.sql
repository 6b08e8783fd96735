-- For each node a of a table `links` (a, b), which links every node to itself, the least one it can reach.
WITH RECURSIVE reached(node, other) AS (
    SELECT a, a FROM links
    UNION
    SELECT links.a, other FROM reached JOIN links ON links.b = node WHERE other < links.a
)
SELECT node, min(other) AS component FROM reached GROUP BY node
