-- Merging day by day must give what one pass over all history gives.
WITH $parsed,
$validation
SELECT * FROM validation
