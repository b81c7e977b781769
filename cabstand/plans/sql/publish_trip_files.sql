SELECT file_name, line_no, 'trips' AS topic, line_text AS msg_value,
    strlen(line_text)::INTEGER AS value_bytes
FROM trip_file_lines WHERE NOT contains(line_text, 'vendor_id') AND trim(line_text, ' ') <> ''
