(run IS NULL OR run NOT IN (SELECT run FROM excluded_slides WHERE run IS NOT NULL))
