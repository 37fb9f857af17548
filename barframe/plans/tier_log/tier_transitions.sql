SELECT ticker,
       count(*) FILTER (from_tier = 'None' AND to_tier = 'Silver Pick') AS none_to_silver,
       count(*) FILTER (from_tier = 'None' AND to_tier = 'Golden Pick') AS none_to_gold,
       count(*) FILTER (from_tier = 'None' AND to_tier = 'Diamond Pick') AS none_to_diamond,
       count(*) FILTER (from_tier = 'Silver Pick' AND to_tier = 'Golden Pick') AS silver_to_gold,
       count(*) FILTER (from_tier = 'Silver Pick' AND to_tier = 'Diamond Pick') AS silver_to_diamond,
       count(*) FILTER (from_tier = 'Golden Pick' AND to_tier = 'Diamond Pick') AS gold_to_diamond
FROM {tier_moves}
GROUP BY ALL
