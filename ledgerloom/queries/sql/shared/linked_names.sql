SELECT DISTINCT one.nome, other.nome AS partner FROM name_traits AS one JOIN name_traits AS other USING (trait)
