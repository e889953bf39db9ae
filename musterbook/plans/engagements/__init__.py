"""Transform activity reports into engagement rows.

Each report is first converted to *mentions*: one row per person and activity, identified by the cleaned
``full_name``. Joining mentions to the roster produces *engagements*.
"""
