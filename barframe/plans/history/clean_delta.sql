SELECT DISTINCT delta_id, fetched_at, ticker, bar_date,
       CASE WHEN isfinite(open_price) THEN open_price END AS open_price,
       CASE WHEN isfinite(high_price) THEN high_price END AS high_price,
       CASE WHEN isfinite(low_price) THEN low_price END AS low_price,
       CASE WHEN isfinite(close_price) THEN close_price END AS close_price,
       volume
FROM price_delta JOIN {utc_dates} USING (date_text)
