SELECT location,
       CASE WHEN regexp_full_match(trim(split_part(location, '-', 1)), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(split_part(location, '-', 1)) AS INTEGER) END AS country_id,
       CASE WHEN len(string_split(location, '-')) >= 2 THEN string_split(location, '-')[2] END AS region_id,
       CASE CASE WHEN len(string_split(location, '-')) >= 2 THEN string_split(location, '-')[2] END
            WHEN '1' THEN 'North' WHEN '2' THEN 'South' WHEN '3' THEN 'East' WHEN '4' THEN 'West'
            WHEN '5' THEN 'Center' WHEN '6' THEN 'Islands' ELSE 'Unknown' END AS region,
       count(*) AS n_lines
FROM (SELECT country AS location FROM order_feed UNION ALL SELECT location FROM pending_queue)
GROUP BY location
