-- Entry numbers split into their prefix and trailing counter (at most 9 digits).
SELECT id,
    CASE WHEN regexp_extract(name, '(?s)^(.*?)([0-9]{1,9})[^0-9]*$', 2) <> ''
         THEN regexp_extract(name, '(?s)^(.*?)([0-9]{1,9})[^0-9]*$', 1) ELSE name END AS prefix,
    CASE WHEN regexp_extract(name, '(?s)^(.*?)([0-9]{1,9})[^0-9]*$', 2) <> ''
         THEN CAST(regexp_extract(name, '(?s)^(.*?)([0-9]{1,9})[^0-9]*$', 2) AS BIGINT) END AS number
FROM account_move
