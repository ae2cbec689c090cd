SELECT nome, partner FROM linked_names
UNION
SELECT path.nome, link.partner FROM reachable_names AS path JOIN linked_names AS link ON link.nome = path.partner
