-- Each document's group of texts that are equal once every run of white space is one space.
WITH squeezed AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT
    doc_id,
    min(doc_id) OVER equals AS keep_id,
    count(*) OVER equals AS group_size,
    doc_id IS NOT DISTINCT FROM min(doc_id) OVER equals AS kept,
    sha256(text) AS text_sha256
FROM squeezed
WINDOW equals AS (PARTITION BY text)
