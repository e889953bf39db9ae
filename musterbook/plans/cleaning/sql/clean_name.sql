-- A typed name in standard spelling and corrected.
coalesce(<<rule_map: 'full_name'>>[<<standard_name: $cell>>], <<standard_name: $cell>>)
