WITH $parsed,
$validation
SELECT * FROM validation
