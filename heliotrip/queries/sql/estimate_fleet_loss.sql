-- uses: manufacturer_kw_loss
WITH sums AS (
    SELECT run_id, standard_version, sum(sample_size)::BIGINT AS sample_size,
           sum(disconnections) / nullif(sum(sample_size), 0) AS unscaled_rate,
           sum(registry_capacity) AS registry_capacity,
           if(count(proportion) = count(*), sum(predicted_kw_loss), NULL) AS predicted_kw_loss,
           if(count(proportion) = count(*), sum(lower_bound_kw_loss), NULL) AS lower_bound_kw_loss,
           if(count(proportion) = count(*), sum(upper_bound_kw_loss), NULL) AS upper_bound_kw_loss
    FROM manufacturer_kw_loss GROUP BY run_id, standard_version
)
SELECT *, predicted_kw_loss / nullif(registry_capacity, 0) AS scaled_rate,
       lower_bound_kw_loss / nullif(registry_capacity, 0) AS lower_bound,
       upper_bound_kw_loss / nullif(registry_capacity, 0) AS upper_bound
FROM sums
