(SELECT run FROM slide_folders WHERE $is_included)
