WITH o AS (
  SELECT cu->'$.loyaltyMembers' AS a1, cc->'$.customerCaseRelationship' AS a2,
         cc->'$.customerCaseComplaint' AS a3, cc->'$.customerCaseFlightLeg' AS a4
  FROM {{objs}} x
), p AS (
  SELECT 'customer.loyaltyMembers' AS array_path, a1 AS a FROM o
  UNION ALL SELECT 'customerCase.customerCaseRelationship', a2 FROM o
  UNION ALL SELECT 'customerCase.customerCaseComplaint', a3 FROM o
  UNION ALL SELECT 'customerCase.customerCaseFlightLeg', a4 FROM o
)
SELECT array_path,
       count(*) FILTER (WHERE a IS NULL OR json_type(a) = 'NULL') AS null_arrays,
       count(*) FILTER (WHERE json_type(a) = 'ARRAY' AND json_array_length(a) = 0) AS empty_arrays,
       CAST(coalesce(sum(CASE WHEN json_type(a) = 'ARRAY'
                         THEN len(list_filter(json_extract(a, '$[*]'), lambda x: json_type(x) = 'NULL')) ELSE 0 END), 0) AS BIGINT)
         AS null_elements
FROM p
GROUP BY array_path
