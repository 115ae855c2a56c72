-- Current account rows removed by the drop rules, with the names of the broken rules.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w),
cleaned AS (
  SELECT trim(Id, w) AS Id, array_to_string(list_transform(regexp_extract_all(trim(Name, w), '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda p: upper(p[1]) || lower(p[2:])), '') AS Name, IsDeleted
  FROM account, ws WHERE __END_AT IS NULL
),
flagged AS (
  SELECT *, list_filter([
      CASE WHEN NOT coalesce(IsDeleted = false, false) THEN 'not_deleted' END,
      CASE WHEN NOT coalesce(Name IS NOT NULL AND Name <> '', false) THEN 'valid_account_name' END
    ], lambda x: x IS NOT NULL) AS failed_rules
  FROM cleaned
)
SELECT * FROM flagged WHERE len(failed_rules) > 0
