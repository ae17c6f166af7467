SELECT * FROM {{view_like_pairs}}
