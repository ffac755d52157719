-- Each document's tokens, and its log10 probability under add-one counts of the training tokens.
-- A space stands for the end of a text, since no word can be one.
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(lower_words, ' ')) AS token
    FROM (SELECT *, id_checksum % 7 = 2 AS held_out FROM ${document_words})
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY ALL)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT coalesce(sum(c), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (SELECT coalesce(sum(c), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens
LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
