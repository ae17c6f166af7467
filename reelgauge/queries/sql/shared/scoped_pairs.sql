-- Every pair twice: among all videos and in its category.
SELECT 'all' AS scope, * REPLACE (NULL::VARCHAR AS tname) FROM {{view_interaction_pairs}}
UNION ALL
SELECT 'category', * FROM {{view_interaction_pairs}}
