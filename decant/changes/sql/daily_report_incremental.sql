WITH lines AS ({{ current_lines }})
{{ report_of_lines }}
