SELECT country_id, CAST(count(DISTINCT country_name) AS INTEGER) AS n_names,
       list_sort(list(DISTINCT country_name)) AS names, min(country_name) AS chosen_name
FROM countries WHERE country_name IS NOT NULL
GROUP BY country_id HAVING count(DISTINCT country_name) >= 2
