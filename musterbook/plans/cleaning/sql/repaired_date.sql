-- The date in a repaired date text.
<<year_month_day: <<repaired_date_text: $cell>> >>
