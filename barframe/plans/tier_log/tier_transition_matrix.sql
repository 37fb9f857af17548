WITH pairs AS (
    SELECT from_tier, unnest(tiers) AS to_tier
    FROM (SELECT ['None', 'Silver Pick', 'Golden Pick', 'Diamond Pick'] AS tiers, unnest(tiers) AS from_tier)
), counted AS (
    SELECT from_tier, to_tier, count(ticker) AS moves
    FROM pairs LEFT JOIN {known_tier_moves} USING (from_tier, to_tier)
    GROUP BY ALL
)
SELECT *, moves / nullif(sum(moves) OVER (PARTITION BY from_tier), 0) AS probability FROM counted
