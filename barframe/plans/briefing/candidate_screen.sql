SELECT ticker, tier, williams_r, win_rate_pct, ad_line,
       none_to_silver + none_to_gold + none_to_diamond + silver_to_gold + silver_to_diamond + gold_to_diamond
           AS upgrades,
       (tier IN ('Silver Pick', 'Golden Pick') AND win_rate_pct > 60 AND upgrades >= 1 AND williams_r <= -20)
           IS TRUE AS is_preferred,
       (close_price > sma200) IS TRUE AS above_sma200
FROM {ticker_briefing}
WHERE (tier = 'Diamond Pick' AND williams_r > -20) IS NOT TRUE
