WITH lagged AS (
    SELECT *, lag(rsi) OVER series AS rsi_prev, lag(macd) OVER series AS macd_prev,
           lag(williams_r) OVER series AS williams_r_prev, lag(cci) OVER series AS cci_prev,
           lead(bar_date) OVER series IS NULL AS is_latest
    FROM {indicator_table}
    WINDOW series AS (PARTITION BY ticker ORDER BY bar_date)
), flagged AS (
    SELECT *,
           (rsi >= 55 - 1e-9 AND rsi > rsi_prev + 1e-9) IS TRUE AS rsi_flag,
           (williams_r >= -22 - 1e-9 AND williams_r > williams_r_prev + 1e-9) IS TRUE AS williams_flag,
           (macd > macd_signal + 1e-9 AND macd > macd_prev + 1e-9) IS TRUE AS macd_flag,
           (cci > -200 + 1e-9 AND cci < 200 - 1e-9) IS TRUE AS cci_flag
    FROM lagged
)
SELECT *, rsi_flag::INTEGER + williams_flag::INTEGER + macd_flag::INTEGER AS score,
       ['None', 'Silver Pick', 'Golden Pick', 'Diamond Pick'][score + 1] AS tier,
       concat_ws(', ',
           CASE WHEN rsi_flag THEN 'RSI >= 55 & Increasing' END,
           CASE WHEN williams_flag THEN 'Williams %R >= -22 & Increasing' END,
           CASE WHEN macd_flag THEN 'MACD > Signal & Increasing' END,
           CASE WHEN cci_flag THEN 'CCI within thresholds' END) AS conditions
FROM flagged
