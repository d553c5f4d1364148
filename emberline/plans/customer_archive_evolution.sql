WITH h AS (
  SELECT *, coalesce(octet_length(value), 0) AS nb,
         CASE WHEN octet_length(value) >= 5 THEN ('0x' || substr(hex(value), 3, 8))::BIGINT END AS sid,
         CASE WHEN octet_length(value) >= 5 THEN substr(hex(value), 1, 2) = '00' END AS magic_ok,
         CASE WHEN octet_length(value) >= 5 THEN decode(unhex(substr(hex(value), 11))) END AS raw_body
  FROM customer_frames),
v AS (SELECT *, CASE WHEN json_valid(raw_body) THEN raw_body END AS body FROM h),
t AS (
  SELECT *, json_type(body) = 'OBJECT' AS obj,
         json_type(body, '$.first_name') = 'VARCHAR' AND json_type(body, '$.last_name') = 'VARCHAR'
         AND json_type(body, '$.age') IN ('UBIGINT', 'BIGINT')
         AND json_type(body, '$.height') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         AND json_type(body, '$.weight') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AS common_ok
  FROM v),
c AS (
  SELECT *, CASE
    WHEN nb < 5 THEN 'short_frame'
    WHEN NOT magic_ok THEN 'bad_magic'
    WHEN sid NOT IN (1, 2, 3) THEN 'unknown_schema'
    WHEN NOT coalesce(obj, false) THEN 'bad_json'
    WHEN NOT coalesce(common_ok AND CASE sid
      WHEN 1 THEN coalesce(json_type(body, '$.automated_email') = 'BOOLEAN', json_type(body, '$.automated_email') IS NULL)
           AND len(list_filter(json_keys(body), lambda k: NOT list_contains(['first_name','last_name','age','height','weight','automated_email'], k))) = 0
      WHEN 2 THEN coalesce(json_type(body, '$.phone_number') IN ('VARCHAR', 'NULL'), json_type(body, '$.phone_number') IS NULL)
           AND coalesce(json_type(body, '$.email') = 'VARCHAR', json_type(body, '$.email') IS NULL)
           AND len(list_filter(json_keys(body), lambda k: NOT list_contains(['first_name','last_name','age','height','weight','phone_number','email'], k))) = 0
      WHEN 3 THEN coalesce(json_type(body, '$.automated_email') = 'BOOLEAN', json_type(body, '$.automated_email') IS NULL)
           AND coalesce(json_type(body, '$.customer_emails') = 'ARRAY', json_type(body, '$.customer_emails') IS NULL)
           AND json_type(body, '$.customer_address') = 'OBJECT' AND json_type(body, '$.signup_ts') IN ('UBIGINT', 'BIGINT')
           AND len(list_filter(json_keys(body), lambda k: NOT list_contains(['first_name','last_name','age','height','weight','automated_email','customer_emails','customer_address','signup_ts'], k))) = 0
      END, false) THEN 'invalid_record'
    ELSE 'ok' END AS outcome
  FROM t)
SELECT "partition", "offset", reader_schema, sid::INTEGER AS schema_id, json_extract_string(body, '$.first_name') AS first_name,
       json_extract_string(body, '$.last_name') AS last_name, json_extract(body, '$.age')::INTEGER AS age,
       json_extract(body, '$.height')::FLOAT AS height, json_extract(body, '$.weight')::FLOAT AS weight,
       CASE WHEN reader_schema = 1 THEN coalesce(json_extract(body, '$.automated_email')::BOOLEAN, true) END AS automated_email,
       CASE WHEN reader_schema = 2 THEN json_extract_string(body, '$.phone_number') END AS phone_number,
       CASE WHEN reader_schema = 2 THEN coalesce(json_extract_string(body, '$.email'), 'missing@example.com') END AS email
FROM c, (VALUES (1), (2)) AS readers(reader_schema) WHERE outcome = 'ok'
