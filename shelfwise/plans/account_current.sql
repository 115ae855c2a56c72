-- Current account versions without the validity columns.
SELECT * EXCLUDE (__START_AT, __END_AT) FROM account WHERE __END_AT IS NULL
