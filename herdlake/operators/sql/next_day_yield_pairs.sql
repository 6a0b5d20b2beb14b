-- Daily means of a cow paired with its mean milk yield on the next calendar day.
WITH daily AS (__DAILY__)
SELECT d.cow_id, d.day, d.daily_avg_rumination, d.daily_avg_temp, d.daily_avg_milk_yield,
  n.daily_avg_milk_yield AS next_day_milk_yield
FROM daily d JOIN daily n ON n.cow_id = d.cow_id AND n.day = d.day + 1
