WITH cells AS (
    SELECT metric, floor(10 * log_views + 1e-13)::INT AS view_cell, floor(10 * log_metric + 1e-13)::INT AS metric_cell,
           tname, count(*) AS pairs
    FROM {{view_interaction_pairs}} GROUP BY ALL
)
SELECT metric, view_cell, metric_cell, sum(pairs)::BIGINT AS pair_count,
       first(tname ORDER BY pairs DESC, tname NULLS LAST) AS top_tname, max(pairs) AS top_count
FROM cells GROUP BY metric, view_cell, metric_cell
