-- uses: pooled_bounds
SELECT run_id, standard_version, manufacturer, n AS sample_size, x AS disconnections, registry_capacity,
       x / nullif(n, 0) AS proportion, low / (1000 * n) AS lower_bound, high / (1000 * n) AS upper_bound,
       proportion * registry_capacity AS predicted_kw_loss, lower_bound * registry_capacity AS lower_bound_kw_loss,
       upper_bound * registry_capacity AS upper_bound_kw_loss
FROM pooled_counts LEFT JOIN pooled_bounds USING (x, n)
