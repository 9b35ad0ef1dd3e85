-- Every value of the table `checked`, as text, with its column's name.
FROM (SELECT COLUMNS(*)::VARCHAR FROM checked) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
