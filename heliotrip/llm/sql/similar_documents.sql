WITH postings AS (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS doc_length,
           count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\pL\pM\pN]+')) AS term FROM documents)
    GROUP BY doc_id, term
),
corpus AS (SELECT count(*)::DOUBLE AS n_docs, (SELECT sum(tf) FROM postings) / count(*) AS mean_length FROM documents),
scores AS (
    SELECT q.doc_id AS query_id, d.doc_id,
           round(sum(ln(1 + (n_docs - d.df + 0.5) / (d.df + 0.5))
                     * d.tf * 2.2 / (d.tf + 1.2 * (0.25 + 0.75 * d.doc_length / mean_length))), 6) AS score
    FROM postings q JOIN postings d USING (term), corpus
    WHERE q.doc_id % 100 = 0
    GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores
QUALIFY rank <= 10
