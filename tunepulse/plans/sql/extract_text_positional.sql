-- Piece 7 (from 0) of each archive line split on double quotes.
SELECT DISTINCT source_file, line_no,
       CASE WHEN len(string_split(value, '"')) >= 8 THEN string_split(value, '"')[8] END AS text
FROM tweet_archive
