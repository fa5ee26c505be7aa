-- Encode the words of `symbols`, which has a row per byte. In each step every word contracts its
-- leftmost pair of least rank. A row knows its right neighbour, so no step has to sort.
WITH RECURSIVE state (word, pos, next_pos, token, next_token, pair_rank, is_final) AS (
    SELECT word, pos, pos + 1, token, next_token, merges.rank, false
    FROM symbols
    LEFT JOIN merges ON merges.pair = (token::BIGINT << 32) + next_token

    UNION ALL

    SELECT word, pos, next_pos, token, next_token, merges.rank, is_final
    FROM (
        -- The pair's left row goes, its right row becomes the merged token, and the row before
        -- learns of its new neighbour. A word without a pair to contract is final.
        SELECT
            old.word,
            CASE WHEN old.pos = best.next_pos THEN best.pos ELSE old.pos END AS pos,
            old.next_pos,
            CASE WHEN old.pos = best.next_pos THEN best.rank ELSE old.token END AS token,
            CASE WHEN old.next_pos = best.pos THEN best.rank ELSE old.next_token END AS next_token,
            best.pos IS NULL AS is_final
        FROM state AS old
        LEFT JOIN (
            SELECT
                word,
                (packed >> 32)::INTEGER AS rank,
                (packed >> 16 & 65535)::INTEGER AS pos,
                (packed & 65535)::INTEGER AS next_pos
            FROM (
                SELECT word, min((pair_rank::BIGINT << 32) + (pos << 16) + next_pos) AS packed
                FROM state
                WHERE pair_rank IS NOT NULL
                GROUP BY word
            )
        ) AS best USING (word)
        WHERE NOT old.is_final AND old.pos IS DISTINCT FROM best.pos
    )
    LEFT JOIN merges ON merges.pair = (token::BIGINT << 32) + next_token
)
SELECT word, token FROM state WHERE is_final ORDER BY word, pos
