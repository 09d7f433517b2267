WITH RECURSIVE split AS (
    SELECT source, document_type, string_split(text, chr(10)) AS lines FROM knowledge_docs
), numbered AS (
    SELECT source, document_type, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split
), marked AS (
    SELECT *, length(regexp_extract(line, '^(#{1,4})[\t-\r\x{85}\p{Z}].', 1)) AS level
    FROM numbered WHERE NOT regexp_full_match(line, '[\t-\r\x{85}\p{Z}]*---[\t-\r\x{85}\p{Z}]*')
), placed AS (
    SELECT *, (count(*) FILTER (level > 0) OVER (PARTITION BY source ORDER BY line_no))::INT AS section_no FROM marked
), gathered AS (
    SELECT source, section_no, document_type, max(level) AS depth,
           regexp_replace(coalesce(max(substr(line, level + 1)) FILTER (level > 0), ''),
                          '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS heading,
           regexp_replace(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (level = 0), ''),
                          '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS body
    FROM placed GROUP BY 1, 2, 3
), in_force AS (
    -- A heading holds until the next one that is not deeper.
    SELECT h.source, h.section_no AS since, h.heading, min(later.section_no) AS until
    FROM gathered h
    LEFT JOIN gathered later ON later.source = h.source AND later.section_no > h.section_no AND later.depth <= h.depth
    WHERE h.depth > 0 GROUP BY 1, 2, 3
), sections AS (
    SELECT s.source, s.section_no, s.document_type, s.heading,
           coalesce(string_agg(f.heading, ' > ' ORDER BY f.since), '') AS heading_path, s.body
    FROM gathered s
    LEFT JOIN in_force f ON f.source = s.source AND s.section_no >= f.since
                        AND s.section_no < coalesce(f.until, 2147483647)
    WHERE s.section_no > 0 OR s.body <> '' GROUP BY 1, 2, 3, 4, 6
), texts AS (
    SELECT source, section_no, nullif(heading_path, '') || ' (continued)' AS opener,
           concat_ws(repeat(chr(10), 2), nullif(heading_path, ''), body) AS whole
    FROM sections WHERE length(body) >= 100
), paragraphs AS MATERIALIZED (
    SELECT source, section_no, opener, unnest(parts) AS paragraph, generate_subscripts(parts, 1) AS n
    FROM (SELECT *, if(length(whole) <= 2000, [whole], regexp_split_to_array(whole, '\n{2,}')) AS parts FROM texts)
), packed(source, section_no, n, part_no, filled) AS (
    SELECT source, section_no, n, 1, length(paragraph) FROM paragraphs WHERE n = 1
    UNION ALL
    SELECT p.source, p.section_no, p.n, part_no + (filled + length(paragraph) > 2000)::INT,
           if(filled + length(paragraph) > 2000, coalesce(length(opener), 0), filled) + length(paragraph)
    FROM packed k JOIN paragraphs p ON p.source = k.source AND p.section_no = k.section_no AND p.n = k.n + 1
), parts AS (
    SELECT source, section_no, part_no,
           concat_ws(repeat(chr(10), 2), if(part_no > 1, min(opener), NULL),
                     string_agg(paragraph, repeat(chr(10), 2) ORDER BY n)) AS text
    FROM packed JOIN paragraphs USING (source, section_no, n) GROUP BY 1, 2, 3
)
SELECT source, (row_number() OVER (PARTITION BY source ORDER BY section_no, part_no))::INT AS chunk_no,
       document_type, heading, heading_path, text
FROM parts JOIN sections USING (source, section_no)
