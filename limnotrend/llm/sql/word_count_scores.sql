-- The yardstick columns of the lattice scores. The end of a text is the token ' ', which no word can be.
WITH RECURSIVE checksums(doc_id, n_bits, crc) AS (
    -- The CRC-32 of the id's digits, one bit at a time; 3988292384 is its polynomial.
    SELECT doc_id, 0, 4294967295 FROM documents
    UNION
    SELECT doc_id, n_bits + 1,
           xor(crc >> 1, (xor(crc, ascii((doc_id::VARCHAR)[n_bits // 8 + 1]) >> (n_bits % 8)) & 1) * 3988292384)
    FROM checksums WHERE n_bits < 8 * length(doc_id::VARCHAR)
),
folds AS (
    SELECT doc_id, xor(crc, 4294967295) % 5 = 1 AS held_out FROM checksums WHERE n_bits = 8 * length(doc_id::VARCHAR)
),
tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM documents JOIN folds USING (doc_id)
),
counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(n)::BIGINT AS train_tokens, count(*) AS n_distinct FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
       sum(log10((coalesce(n, 0) + 0.5::DOUBLE) / (train_tokens + 0.5::DOUBLE * (n_distinct + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
