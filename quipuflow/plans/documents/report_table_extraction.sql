-- uses: report_page_ingest
WITH lines AS (
    SELECT report_id, page_no, generate_subscripts(parts, 1) AS position, trim(unnest(parts), E' \t\r') AS line
    FROM (SELECT *, string_split(page_text, E'\n') AS parts FROM report_page_ingest)
), marked AS (
    SELECT *, min(position) FILTER (contains(line, 'Puerto Zulén')) OVER page AS first_line,
           min(position) FILTER (contains(line, 'Total general')) OVER page AS last_line,
           list_resize(regexp_split_to_array(line, ' {2,}'), 9, '') AS cells
    FROM lines WINDOW page AS (PARTITION BY report_id, page_no)
)
SELECT report_id, page_no, (position - first_line + 1)::INT AS line_no, cells[1] AS sector, cells[2] AS m1,
       cells[3] AS m2, cells[4] AS m3, cells[5] AS m4, cells[6] AS m5, cells[7] AS m6, cells[8] AS m7, cells[9] AS m8,
       regexp_extract(line, '^(?:[^ ](?: ?[^ ])* {2,}){9}([^ ].*)$', 1) AS m9
FROM marked WHERE position BETWEEN first_line AND last_line
