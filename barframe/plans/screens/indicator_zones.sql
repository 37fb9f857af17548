SELECT ticker, bar_date,
       CASE WHEN rsi > 70 + 1e-9 THEN 'overbought' WHEN rsi < 30 - 1e-9 THEN 'oversold'
            WHEN rsi IS NOT NULL THEN 'neutral' END AS rsi_zone,
       CASE WHEN mfi > 80 + 1e-9 THEN 'overbought' WHEN mfi < 20 - 1e-9 THEN 'oversold'
            WHEN mfi IS NOT NULL THEN 'neutral' END AS mfi_zone,
       CASE WHEN williams_r > -20 + 1e-9 THEN 'overbought' WHEN williams_r < -80 - 1e-9 THEN 'oversold'
            WHEN williams_r IS NOT NULL THEN 'neutral' END AS williams_zone,
       CASE WHEN cci > 200 + 1e-9 THEN 'overbought' WHEN cci < -200 - 1e-9 THEN 'oversold'
            WHEN cci IS NOT NULL THEN 'neutral' END AS cci_zone,
       (macd > 1e-9)::INTEGER - (macd < -1e-9)::INTEGER AS macd_sign,
       macd - macd_signal AS macd_diff
FROM {indicator_table}
