SELECT *, 1::DOUBLE AS x0, x::DOUBLE AS x1, x::DOUBLE * x AS x2
FROM (SELECT pubdate_day, view_count, x FROM {{day_index}}
      UNION ALL SELECT forecast_date, NULL, x FROM {{forecast_days}})
