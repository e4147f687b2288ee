-- uses: base_margins, domain_margins
SELECT request_id, role_name, b.margin AS base_margin, d.margin AS domain_margin,
       if(d.margin > 0, 'gained', 'lost') AS outcome
FROM base_margins b JOIN domain_margins d USING (request_id, role_name)
WHERE (b.margin > 0) <> (d.margin > 0)
