SELECT * FROM user_visit_action
WHERE date BETWEEN '2019-11-01' AND '2019-12-28'
    AND user_id IN (SELECT user_id FROM user_info WHERE age BETWEEN 20 AND 50)
