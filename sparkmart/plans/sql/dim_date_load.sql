SELECT date_key::INT AS date_key, calendar_date::DATE AS calendar_date,
       day_of_month::SMALLINT AS day_of_month, week_day::SMALLINT AS week_day, week_day_name,
       month_number::SMALLINT AS month_number, month_name,
       quarter_number::SMALLINT AS quarter_number, year_number::SMALLINT AS year_number
FROM calendar_days
