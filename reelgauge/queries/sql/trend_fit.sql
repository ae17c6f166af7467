SELECT n, last_day, b0, b1, b2,
       CASE WHEN n = 1 THEN NULL WHEN min(y) = max(y) THEN 1
            ELSE 1 - sum((y - fitted) ** 2) / (n * var_pop(y)) END AS r2,
       printf('R²=%.2f', round(r2 * 100)::INT / 100) AS r2_label
FROM {{view_trend}} GROUP BY n, last_day, b0, b1, b2
