SELECT file_name, r.line_no,
    CASE WHEN r.fields IS NULL THEN 'broken_quoting'
        WHEN len(r.fields) < len(h.fields) THEN 'too_few_fields'
        WHEN len(r.fields) > len(h.fields) THEN 'too_many_fields' END AS problem,
    len(h.fields)::INT AS expected_fields, len(r.fields)::INT AS found_fields, r.line_text
FROM csv_records r JOIN csv_records h USING (file_name)
WHERE h.is_header AND h.fields IS NOT NULL AND r.line_text <> '' AND problem IS NOT NULL
