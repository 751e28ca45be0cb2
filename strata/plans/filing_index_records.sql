-- Typed filing records from the fixed-width quarterly index files.
WITH rule AS (
  SELECT index_file, min(line_no) AS r FROM filing_index WHERE regexp_full_match(line, '-{10,}') GROUP BY index_file
), body AS (
  SELECT f.index_file, f.line_no, f.line FROM filing_index f JOIN rule USING (index_file)
  WHERE f.line_no > rule.r AND NOT regexp_full_match(f.line, '\s*')
), rec AS (
  SELECT index_file, line_no,
    regexp_replace(substr(line, 1, 60), '^\s+|\s+$', '', 'g') AS company_name,
    regexp_replace(substr(line, 61, 12), '^\s+|\s+$', '', 'g') AS form_type,
    regexp_replace(substr(line, 73, 12), '^\s+|\s+$', '', 'g') AS cik_text,
    regexp_replace(substr(line, 85, 12), '^\s+|\s+$', '', 'g') AS date_text,
    regexp_replace(substr(line, 97, 104), '^\s+|\s+$', '', 'g') AS url
  FROM body
), typed AS (
  SELECT *, CASE WHEN regexp_full_match(cik_text, '[0-9]+') THEN try_cast(cik_text AS BIGINT) END AS cik,
         CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END AS date_filed
  FROM rec
)
SELECT index_file, line_no::INT AS line_no,
  try_cast(regexp_extract(index_file, '^([0-9]{4})/QTR([1-4])/', 1) AS INT) AS year,
  try_cast(regexp_extract(index_file, '^([0-9]{4})/QTR([1-4])/', 2) AS INT) AS quarter,
  company_name, form_type, cik, date_filed, url
FROM typed WHERE cik IS NOT NULL AND date_filed IS NOT NULL AND regexp_matches(index_file, '^[0-9]{4}/QTR[1-4]/')
