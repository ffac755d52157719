-- The groups of documents whose sets of three-word shingles have a Jaccard similarity of 0.9 or more.
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT doc_id,
           list_distinct([array_to_string(lower_words[place + 1:place + 3], ' ')
                          FOR place IN range(greatest(len(lower_words) - 2, least(len(lower_words), 1)))]) AS shingles
    FROM ${document_words}
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS partner
    FROM members AS one
    JOIN members AS other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
),
reachable(doc_id, target) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reachable.doc_id, partner FROM reachable JOIN links ON links.doc_id = target
)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(target) FROM reachable WHERE reachable.doc_id = sets.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
