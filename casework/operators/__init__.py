"""DataFrame-to-DataFrame operators: entities, joins, rules applied to tables, analytics and state logic."""
