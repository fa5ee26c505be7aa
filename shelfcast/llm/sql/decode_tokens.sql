-- The bytes of each sequence in `positions`. They are joined as hexadecimal text, because a token
-- alone need not be valid UTF-8. A sequence with an unknown id decodes to null. Ordering costs more
-- than joining, so a row holds up to four tokens.
SELECT
    sequence,
    CASE
        WHEN count(a.hex) + count(b.hex) + count(c.hex) + count(d.hex) = sum(n_tokens)
        THEN unhex(string_agg(concat(a.hex, b.hex, c.hex, d.hex), '' ORDER BY pos))
    END AS decoded
FROM positions
LEFT JOIN tokens AS a ON a.token = token_0
LEFT JOIN tokens AS b ON b.token = token_1
LEFT JOIN tokens AS c ON c.token = token_2
LEFT JOIN tokens AS d ON d.token = token_3
GROUP BY sequence
