-- uses: variant_counts
-- Sums the binomial tail term by term at every chance on the grid. Bounds are numerators over 1000 n.
WITH pairs AS (
    SELECT DISTINCT x, n FROM variant_counts WHERE n > 0
), chances AS (
    SELECT x, n, step, (1000 * x + step * n) / (1000 * n) AS g
    FROM (SELECT *, unnest(range(-1000, 1001)) AS step FROM pairs) WHERE g > 0 AND g < 1 AND step <> 0
), tails AS (
    SELECT x, n, step,
           list_sum([exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * ln(g) + (n - k) * ln(1 - g))
                     FOR k IN if(step < 0, range(x, n + 1), range(x + 1))]) AS tail
    FROM chances
)
SELECT x, n, coalesce(max(1000 * x + step * n) FILTER (step < 0 AND tail <= 0.025 + 1e-13), 0) AS low,
       coalesce(min(1000 * x + step * n) FILTER (step > 0 AND tail < 0.025 - 1e-13), 1000 * n) AS high
FROM pairs LEFT JOIN tails USING (x, n)
GROUP BY x, n
