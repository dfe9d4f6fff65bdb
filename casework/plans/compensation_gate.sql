SELECT coalesce(bool_or(json_array_length(cc->'$.customerCaseCompensation') > 0), false) AS has_compensation
FROM {{objs}} o
