SELECT *
FROM {tier_moves}
WHERE list_position(['None', 'Silver Pick', 'Golden Pick', 'Diamond Pick'], to_tier)
    > list_position(['None', 'Silver Pick', 'Golden Pick', 'Diamond Pick'], from_tier)
