SELECT * REPLACE (date::DATE AS date) FROM day_calendar
