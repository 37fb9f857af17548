-- The UTC day of every readable date text in the delta and in the vendor files.
WITH texts AS (
    SELECT date_text FROM price_delta
    UNION
    SELECT cells[1] FROM {vendor_cells}
), parts AS (
    SELECT date_text, regexp_extract(
        trim(date_text, ' '),
        '^(\d{4}-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:Z|([+-])(\d\d):(\d\d))?)?$',
        ['day', 'time', 'sign', 'hours', 'minutes']) AS p
    FROM texts
), dated AS (
    SELECT date_text,
           CAST(try_cast(p.day || ' ' || coalesce(nullif(p.time, ''), '00:00:00') AS TIMESTAMP)
                - to_hours(coalesce(try_cast(p.sign || p.hours AS INTEGER), 0))
                - to_minutes(coalesce(try_cast(p.sign || p.minutes AS INTEGER), 0)) AS DATE) AS bar_date
    FROM parts
    WHERE p.day <> ''
)
SELECT * FROM dated WHERE bar_date IS NOT NULL
