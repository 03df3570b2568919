WITH trees AS {{located_measurements}}, equations AS {{checked_applications}}
SELECT * FROM {{tree_equation_pairs}}
