SELECT
    sum(length_hours) AS total_hours,
    avg(length_hours) AS avg_hours,
    max(length_hours) AS max_hours,
    min(length_hours) AS min_hours
FROM facts
