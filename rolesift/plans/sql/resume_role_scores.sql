-- uses: domain_margins
SELECT request_id, role_name, margin, 1 / (1 + exp(-margin)) AS probability, (margin > 0)::INTEGER AS prediction
FROM domain_margins WHERE model_kind = 'bank'
