-- What each keyword adds to a deployed model's margin, over all its slots.
-- uses: role_model_slots
SELECT role_name, keyword, sum(coefficient) AS gain FROM role_model_slots GROUP BY role_name, keyword
