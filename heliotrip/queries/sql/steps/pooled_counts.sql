-- uses: match_registry
SELECT run_id, standard_version,
       if(sample_size >= 30 AND m.manufacturer NOT IN ('Unknown', 'Multiple', 'Mixed'), m.manufacturer, 'Other')
           AS manufacturer,
       coalesce(sum(disconnections), 0)::BIGINT AS x, coalesce(sum(sample_size), 0)::BIGINT AS n,
       coalesce(sum(registry_capacity), 0) AS registry_capacity
FROM match_registry m
GROUP BY 1, 2, 3
