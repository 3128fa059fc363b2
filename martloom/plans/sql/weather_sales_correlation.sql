-- with: weather_days
SELECT place_id, count(*) AS days,
       if(count(DISTINCT revenue) > 1 AND count(DISTINCT high) > 1, corr(revenue, high), NULL)
           AS corr_temperature,
       if(count(DISTINCT revenue) > 1 AND count(DISTINCT rain) > 1, corr(revenue, rain), NULL)
           AS corr_precipitation
FROM weather_days
GROUP BY place_id
