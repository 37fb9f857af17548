-- Follows every path of up to five moves until it arrives at Diamond.
WITH RECURSIVE chances AS (
    SELECT ticker, from_tier, to_tier, count(*) / sum(count(*)) OVER (PARTITION BY ticker, from_tier) AS chance
    FROM {known_tier_moves}
    GROUP BY ticker, from_tier, to_tier
), paths AS (
    SELECT ticker, arg_max(to_tier, bar_date) AS latest_tier, arg_max(to_tier, bar_date) AS tier,
           0 AS steps, 1::DOUBLE AS chance
    FROM {known_tier_moves}
    GROUP BY ticker
    UNION ALL
    SELECT p.ticker, latest_tier, to_tier, steps + 1, p.chance * c.chance
    FROM paths AS p JOIN chances AS c ON c.ticker = p.ticker AND c.from_tier = p.tier
    WHERE steps < 5 AND p.tier <> 'Diamond Pick'
)
SELECT ticker, latest_tier,
       sum(if(tier = 'Diamond Pick' AND steps <= 1, chance, 0)) AS reach_1,
       sum(if(tier = 'Diamond Pick' AND steps <= 3, chance, 0)) AS reach_3,
       sum(if(tier = 'Diamond Pick', chance, 0)) AS reach_5
FROM paths
GROUP BY ALL
