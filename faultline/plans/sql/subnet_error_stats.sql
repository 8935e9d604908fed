WITH $parsed,
addresses AS (
    SELECT *, string_split(entity, '.') AS octets,
           len(octets) = 4 AND list_has_all(list_transform(range(256), lambda number: number::VARCHAR), octets) AS is_ipv4
    FROM entities WHERE dimension = 'ip'
),
memberships AS (
    SELECT *, unnest(if(is_ipv4, [array_to_string(octets[:2], '.') || '.0.0/16', array_to_string(octets[:3], '.') || '.0/24'],
                        ['other'])) AS network
    FROM addresses
)
SELECT network, count(*) AS clients, count(*) FILTER (total >= 5 AND error_rate > 0.3) AS failing_clients,
       sum(total)::BIGINT AS total, sum(errors)::BIGINT AS errors, sum(errors) / sum(total) AS error_rate
FROM memberships GROUP BY network
