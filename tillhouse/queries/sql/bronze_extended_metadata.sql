SELECT source_file, line_no, line AS original_content, arrived_at, source_system, source_version, sent_by
FROM landing_lines LEFT JOIN landing_files USING (source_file)
WHERE line_no > 1
