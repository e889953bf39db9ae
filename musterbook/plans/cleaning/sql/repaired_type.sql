-- An engagement type under its current label.
coalesce(<<rule_map: 'type_label'>>[$cell], $cell)
