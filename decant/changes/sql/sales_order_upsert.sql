WITH lines AS ({{ current_lines }})
{{ curated_lines }}
