WITH riders AS (
    SELECT age // 10 * 10 AS age_band,
        if(gender = 'Male', tripduration, NULL) AS male,
        if(gender = 'Female', tripduration, NULL) AS female
    FROM trips
    WHERE gender IN ('Male', 'Female') AND tripduration IS NOT NULL AND age BETWEEN 16 AND 100
)
SELECT age_band, count(male) AS male_count, count(female) AS female_count,
    avg(male) AS male_avg, avg(female) AS female_avg, female_avg - male_avg AS gap,
    sqrt(var_samp(male) / male_count + var_samp(female) / female_count) AS gap_std_error
FROM riders
GROUP BY age_band
