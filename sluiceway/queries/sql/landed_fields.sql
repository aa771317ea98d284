-- Every data line of the landed files, split into unquoted fields beside its header's names.
SELECT
    line.* EXCLUDE (line_text),
    header.line_text AS header,
    string_split(header.line_text, ',') AS names,
    list_transform(
        regexp_extract_all(line.line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
    ) AS fields
FROM landed_lines AS line
JOIN landed_lines AS header ON header.source_file = line.source_file AND header.line_no = 1
WHERE line.line_no > 1 AND trim(line.line_text, ' ') <> ''
