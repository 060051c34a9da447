-- uses: model_bounds
SELECT run_id, manufacturer, model, n AS sample_size, x AS disconnections, x / n AS proportion,
       low / (1000 * n) AS lower_bound, high / (1000 * n) AS upper_bound
FROM model_counts JOIN model_bounds USING (x, n)
