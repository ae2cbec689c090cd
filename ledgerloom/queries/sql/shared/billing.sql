SELECT * FROM entries WHERE valor IS NOT NULL
