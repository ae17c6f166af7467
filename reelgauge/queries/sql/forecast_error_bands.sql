WITH day_values AS (
    UNPIVOT {{daily_stats}} ON view_count, like_count, video_count INTO NAME name VALUE y
), last_days AS (
    SELECT *, sum((y - fitted) ** 2) OVER (PARTITION BY name) / (n - 3) AS noise
    FROM {{quadratic_fits}} WHERE n > 3 QUALIFY x = n - 1
), ahead AS (
    SELECT *, (x + step - middle) ** 2 AS square FROM (SELECT *, unnest([1, 2, 3]) AS step FROM last_days)
)
SELECT name AS measure, last_day + step AS forecast_date, b0 + b1 * (x + step) + b2 * (x + step) ** 2 AS predicted,
       sqrt(noise * (1 + square / uu + (uuuu - 2 * uu * square + n * square * square)
           / (n * uuuu - uu * uu))) AS std_error
FROM ahead
