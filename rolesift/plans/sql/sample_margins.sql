-- Each labelled sample's margin under each deployed model, and whether it truly has that role.
WITH segmented AS (SELECT sample_id AS id, role_name AS label, tokens FROM role_samples WHERE role_name IS NOT NULL)
SELECT role_name, margin, label = role_name AS positive FROM {model_margins} JOIN segmented USING (id)
