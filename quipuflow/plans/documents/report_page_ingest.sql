SELECT report_id, generate_subscripts(pages, 1)::INT AS page_no, file_path, unnest(pages) AS page_text
FROM (SELECT DISTINCT report_id, file_path, string_split(report_text, chr(12)) AS pages FROM report_files)
