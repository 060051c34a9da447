SELECT * REPLACE (try_strptime(r.date, '%Y-%m-%d')::DATE AS date)
FROM registry_by_size r
WHERE strftime(try_strptime(r.date, '%Y-%m-%d'), '%Y-%m-%d') = r.date
