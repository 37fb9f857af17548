SELECT b.*, is_surge, (obv > lag(obv) OVER (PARTITION BY ticker ORDER BY bar_date)) IS TRUE AS obv_rising,
       CASE WHEN (macd > macd_signal + 1e-9 AND macd > 1e-9) IS NOT TRUE THEN NULL
            WHEN rsi BETWEEN 55 - 1e-9 AND 60 + 1e-9 AND williams_r BETWEEN -22 - 1e-9 AND -16 + 1e-9
            THEN 'signal_1'
            WHEN rsi > 60 + 1e-9 AND rsi <= 65 + 1e-9 AND williams_r > -20 + 1e-9 AND williams_r <= -9 + 1e-9
            THEN 'signal_2'
            WHEN rsi > 65 + 1e-9 AND rsi <= 70 + 1e-9 AND williams_r > -16 + 1e-9 AND williams_r <= -2 + 1e-9
            THEN 'signal_3'
       END AS signal_name
FROM {tiered_bars} AS b JOIN {volume_surge} USING (ticker, bar_date)
