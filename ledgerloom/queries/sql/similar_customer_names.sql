WITH folded AS (
    SELECT folded_form(nome) AS name, count(*) AS uses FROM buyers WHERE name <> '' GROUP BY ALL
), shortened AS (
    SELECT name, uses, name[:cut] || name[cut + 2:] AS rest
    FROM (SELECT *, unnest(range(length(name) + 1)) AS cut FROM folded)
)
SELECT DISTINCT a.name AS name_a, b.name AS name_b, a.uses AS rows_a, b.uses AS rows_b
FROM shortened AS a JOIN shortened AS b USING (rest)
WHERE a.name < b.name
  AND (length(a.name) <> length(b.name)
       OR len([place FOR place IN range(1, length(a.name) + 1) IF a.name[place] <> b.name[place]]) = 1)
