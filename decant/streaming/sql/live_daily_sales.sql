WITH lines AS ({{ latest_feed_lines }})
{{ report_of_lines }}
