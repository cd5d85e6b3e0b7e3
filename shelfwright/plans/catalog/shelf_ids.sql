-- The shelf that each label means.
SELECT * FROM shelves QUALIFY id = min(id) OVER (PARTITION BY label_name)
