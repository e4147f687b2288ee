-- uses: base_margins
SELECT request_id, role_name, margin, 1 / (1 + exp(-margin)) AS probability, (margin > 0)::INTEGER AS prediction,
       if(margin > 0, 'suitable', 'not suitable') AS verdict
FROM base_margins WHERE model_kind = 'screen'
