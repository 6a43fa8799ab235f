SELECT feature, category, row_count, encoded FROM full_dictionary
