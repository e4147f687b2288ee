-- uses: own_keyword_features, index_titles
SELECT posting_id,
       concat_ws(',', posting_id, class_id, (class_id = 8)::INTEGER, array_to_string(features, ',')) AS line_text
FROM own_keyword_features JOIN index_titles USING (title)
