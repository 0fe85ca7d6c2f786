WITH split AS (
    SELECT doc_id::varchar AS struc_id, text,
           list_filter(
               list_transform(string_split(text, chr(10)),
                              lambda line: trim(regexp_replace(lower(line), '[^\p{L}\p{N}]+', ' ', 'g'), ' ')),
               lambda line: line <> '') AS lines
    FROM documents
), readable AS (
    SELECT *, string_split(array_to_string(lines, ' '), ' ') AS words FROM split WHERE len(lines) > 0
), keyed AS (
    SELECT struc_id,
           md5(array_to_string(list_sort(list_distinct(words)), ' ')) AS h1,
           md5(array_to_string(list_sort(words), ' ')) AS h2,
           md5(array_to_string(words, ' ')) AS h3,
           md5(array_to_string(lines, chr(10))) AS h4,
           md5(text) AS h5
    FROM readable
), fragments AS (
    SELECT DISTINCT struc_id, line
    FROM (SELECT struc_id, unnest(lines) AS line FROM readable)
    WHERE len(string_split(line, ' ')) >= 5
)
SELECT struc_id, h1, h2, h3, h4, h5, md5(line) AS fragment_h4, line AS fragment_text
FROM split LEFT JOIN keyed USING (struc_id) LEFT JOIN fragments USING (struc_id)
