-- The rules of one kind as a map from original to corrected.
(SELECT map(list(original), list(corrected)) FROM rules_in_effect WHERE kind = $cell)
