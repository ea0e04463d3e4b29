-- Dangling values that resemble exactly one value of their parent.
WITH spellings AS (
    SELECT parent, pointer AS text FROM link_pointers UNION SELECT parent, target FROM link_targets
), forms AS (
    SELECT *, CASE
        WHEN parent <> 'zips' THEN lower(trim(text, ' '))
        WHEN length(text) BETWEEN 1 AND 4 THEN lpad(text, 5, '0')
        ELSE text
    END AS normal
    FROM spellings
), orphans AS (
    SELECT relation, parent, pointer AS text, count(*) AS child_rows
    FROM link_pointers p ANTI JOIN link_targets t ON t.parent = p.parent AND target = pointer
    GROUP BY ALL
), candidates AS (
    SELECT t.parent, target, normal
    FROM link_targets t JOIN forms f ON f.parent = t.parent AND text = target
)
SELECT relation, text AS orphan_value, min(target) AS suggested_value, child_rows
FROM orphans JOIN forms USING (parent, text) JOIN candidates USING (parent, normal)
GROUP BY ALL
HAVING count(*) = 1
