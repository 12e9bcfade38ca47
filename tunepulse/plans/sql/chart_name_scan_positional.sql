-- Text between the first and second comma of each chart data line.
SELECT line_no, split_part(line, ',', 2) AS name
FROM chart_lines WHERE line_no > 1 AND contains(line, ',')
