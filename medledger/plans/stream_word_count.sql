-- Words of the documents' lines: split at spaces, trailing empty pieces dropped; an empty line is one empty word.
WITH lines AS (
    SELECT unnest(string_split_regex(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')) AS line
    FROM documents WHERE text != ''
),
words AS (
    SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS word FROM lines WHERE line = '' OR rtrim(line, ' ') != ''
)
SELECT word, count(*) AS count FROM words GROUP BY word
