WITH trees AS (FROM felled_trees LEFT JOIN plots USING (plot_id)),
    equations AS {{checked_applications}}
SELECT * FROM {{tree_equation_pairs}}
