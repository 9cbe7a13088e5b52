-- Raw movie lines whose text contains a French or German original-language field.
SELECT file_name, line_no, value
FROM movie_lines
WHERE regexp_matches(value, '"OriginalLanguage":"(fr|de)"')
