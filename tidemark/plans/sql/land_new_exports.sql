-- First run: every export is landed; receipts carry the bytes' length and SHA-256.
SELECT export_id, CAST(octet_length(content) AS BIGINT) AS n_bytes, sha256(content) AS sha256,
       CAST(NULL AS VARCHAR) AS error, (SELECT max(modified_at) FROM report_exports) AS next_mark
  FROM report_exports
