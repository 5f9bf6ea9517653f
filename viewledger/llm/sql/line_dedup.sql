-- For documents with unique ids.
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
),
windows AS (
    SELECT doc_id, number AS first, lead(number, 2) OVER in_order AS last,
           [content, lead(content) OVER in_order, lead(content, 2) OVER in_order] AS contents
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines)
    WHERE content <> ''
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY number)
),
later AS (
    SELECT * FROM windows WHERE last IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first) > 1
),
marked AS (
    SELECT *, EXISTS (FROM later WHERE later.doc_id = lines.doc_id AND number BETWEEN first AND last) AS goes FROM lines
)
SELECT doc_id,
       coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), left(any_value(text), 0)) AS text,
       count(line)::INTEGER AS n_lines,
       count(line) FILTER (goes)::INTEGER AS n_removed
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
