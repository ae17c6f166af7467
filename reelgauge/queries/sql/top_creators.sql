SELECT row_number() OVER (ORDER BY total_views DESC NULLS LAST, owner_name NULLS LAST)::INT AS place, *
FROM {{creator_totals}}
QUALIFY place <= 10
