-- Null and dangling values in each link between the cleaned datasets.
SELECT r.relation, count(c.relation) AS child_rows,
    count(c.relation) - count(pointer) AS null_references,
    count(pointer) - count(target) AS orphan_rows,
    count(DISTINCT pointer) - count(DISTINCT target) AS orphan_values
FROM link_relations r
LEFT JOIN link_pointers c ON c.relation = r.relation
LEFT JOIN link_targets p ON p.parent = r.parent AND target = pointer
GROUP BY ALL
