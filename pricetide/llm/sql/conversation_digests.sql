-- Reads a table or view named turns.
SELECT conv_id,
       count(*) AS n_turns,
       sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS FIRST, role, text)) AS turns_sha256,
       CAST(sum(length(trained)) AS BIGINT) AS loss_chars,
       sha256(string_agg(trained, '' ORDER BY turn NULLS FIRST, role, text)) AS loss_sha256
FROM (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text,
           CASE WHEN role = 'assistant' THEN coalesce(text, '') ELSE '' END AS trained
    FROM turns
)
GROUP BY conv_id
