-- Compares every two keys on purpose, as a check of the job on small tables.
WITH RECURSIVE spellings AS (
    SELECT key_of(product) AS product_key, count(*) AS facts
    FROM (SELECT DISTINCT * FROM trade_facts) WHERE product_key <> '' GROUP BY ALL
), links AS (
    SELECT a.product_key AS member, b.product_key AS neighbour
    FROM spellings a JOIN spellings b ON length(a.product_key) - length(b.product_key) BETWEEN -1 AND 1
    WHERE least(length(a.product_key), length(b.product_key)) >= 7 AND levenshtein(a.product_key, b.product_key) = 1
), reach AS (
    SELECT product_key, facts, product_key AS member FROM spellings
    UNION SELECT product_key, facts, neighbour FROM reach JOIN links USING (member)
)
SELECT r.product_key, r.facts, first(member ORDER BY s.facts DESC, member) AS standard_key, count(*) AS cluster_size
FROM reach r JOIN spellings s ON s.product_key = member GROUP BY ALL
