WITH described AS (
    SELECT adid, userid, coalesce(nullif(lower(trim(gender, ' ')), ''), 'unknown') AS sex,
        if(age >= 0, (age // 10 * 10)::VARCHAR, 'unknown') AS decade
    FROM ad_clicks LEFT JOIN user_info ON user_id::VARCHAR = userid
)
SELECT adid, ['gender_age', 'gender', 'age', 'total'][grouping(sex, decade) + 1] AS level,
    coalesce(sex, '') AS gender, coalesce(decade, '') AS age_band, count(*) AS click_count,
    count(DISTINCT userid) AS user_count
FROM described GROUP BY adid, CUBE (sex, decade)
