-- Encode very long words, for which one pair per step would take quadratic time. A pair that has
-- the least rank within the reach of the longest token cannot be overtaken by any other, so all
-- such pairs are contracted in the same step; of overlapping ones, every second from the left.
-- The tokens are the same as pair by pair, since training ranks each token after its two parts.
WITH RECURSIVE state (word, pos, token, is_final) AS (
    SELECT word, pos, token, false FROM symbols

    UNION ALL (
        WITH paired AS (
            SELECT word, pos, token, lead(token) OVER (PARTITION BY word ORDER BY pos) AS next_token
            FROM state
            WHERE NOT is_final
        ), ranked AS (
            SELECT word, pos, token, rank,
                rank = min(rank) OVER (in_word ROWS BETWEEN $reach PRECEDING AND $reach FOLLOWING)
                    AS is_least,
                rank IS DISTINCT FROM lag(rank) OVER in_word AS starts_run,
                row_number() OVER in_word AS place
            FROM paired
            LEFT JOIN merges ON merges.pair = (token::BIGINT << 32) + next_token
            WINDOW in_word AS (PARTITION BY word ORDER BY pos)
        ), runs AS (
            SELECT word, pos, token, rank, place,
                max(CASE WHEN starts_run THEN place ELSE 0 END) OVER in_word AS run_start,
                max(CASE WHEN is_least THEN 0 ELSE place END) OVER in_word AS last_held_up,
                count(rank) OVER (in_word ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
                    = 0 AS is_final
            FROM ranked
            WINDOW in_word AS (PARTITION BY word ORDER BY pos)
        ), chosen AS (
            SELECT *, last_held_up < run_start AND (place - run_start) % 2 = 0 AS contracts FROM runs
        )
        SELECT word, pos, CASE WHEN contracts THEN rank ELSE token END, is_final
        FROM chosen
        QUALIFY NOT lag(contracts, 1, false) OVER (PARTITION BY word ORDER BY pos)
    )
)
SELECT word, token FROM state WHERE is_final ORDER BY word, pos
