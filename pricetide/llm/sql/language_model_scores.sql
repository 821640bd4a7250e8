WITH folds AS (
    -- CRC-32 of the id's digits, one bit at a time.
    SELECT doc_id, text,
           xor(4294967295, list_reduce(
               [4294967295] || flatten([[ascii(digit), 0, 0, 0, 0, 0, 0, 0] FOR digit IN split(doc_id::VARCHAR, '')]),
               lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384)
           )) % 10 = 0 AS held_out
    FROM documents
), tokens AS (
    SELECT doc_id, held_out,
           unnest(regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') || ['end of text']) AS token
    FROM folds
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out,
       count(*) AS n_tokens,
       count(seen) AS n_known,
       (SELECT CAST(coalesce(sum(seen), 0) AS BIGINT) FROM counts) AS train_tokens,
       sum(log10((coalesce(seen, 0) + 0.1) / (SELECT coalesce(sum(seen), 0) + 0.1 * (count(*) + 1) FROM counts)))
           AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
