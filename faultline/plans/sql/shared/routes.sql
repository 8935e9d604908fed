-- Every URL's totals with its route.
routes AS (
    SELECT entity, total AS url_total, errors AS url_errors,
           array_to_string(list_transform(string_split(regexp_extract(entity, '^[^?#]*'), '/'),
               lambda segment: if(regexp_full_match(segment, '[0-9]+'), '{id}', segment)), '/') AS route
    FROM entities WHERE dimension = 'url'
)
