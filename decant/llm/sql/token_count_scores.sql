WITH tokens AS MATERIALIZED (
    -- No word is empty, so the empty string can stand for the end of a text.
    SELECT doc_id, doc_id IN (SELECT doc_id FROM held_out_documents) AS held_out,
        unnest(list_append(words, '')) AS token
    FROM ({{ lower_case_words }})
), counts AS MATERIALIZED (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
    (SELECT sum(seen)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(seen, 0) + 0.1) / (SELECT sum(seen) + 0.1 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
