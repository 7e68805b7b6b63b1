-- Each dropped file of an export table with its header's names, and what is missing from or extra in them.
SELECT file_id, drop_date, table_name,
       coalesce(string_split(replace(header_line, 'lenght', 'length'), ','), []) AS names,
       list_sort(list_filter(wanted, lambda name: NOT list_contains(names, name))) AS missing,
       list_sort(list_distinct(list_filter(
           coalesce(string_split(header_line, ','), []), lambda name, place: NOT list_contains(wanted, names[place])
       ))) AS extra
FROM drop_files
JOIN (SELECT table_name, list(column_name) AS wanted FROM ({{export_columns}}) GROUP BY table_name) USING (table_name)
