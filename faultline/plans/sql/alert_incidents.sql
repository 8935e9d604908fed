WITH $alerts,
$incidents
SELECT * FROM incidents
