WITH RECURSIVE worded AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id,
           list_distinct([
               array_to_string(words[place + 1:place + 5], ' ')
               FOR place IN range(greatest(len(words) - 4, sign(len(words))))
           ]) AS shingles
    FROM worded
), postings AS (
    SELECT DISTINCT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT own.doc_id, other.doc_id AS partner
    FROM postings own JOIN postings other USING (shingle)
    GROUP BY own.doc_id, own.size, other.doc_id, other.size
    HAVING 100 * count(*) >= 75 * (own.size + other.size - count(*))
), reached AS (
    SELECT doc_id, partner FROM links
    UNION
    SELECT reached.doc_id, links.partner FROM reached JOIN links ON links.doc_id = reached.partner
)
SELECT doc_id, len(shingles) AS n_shingles, coalesce(lowest, doc_id) AS component_id
FROM sets
LEFT JOIN (SELECT doc_id, min(partner) AS lowest FROM reached GROUP BY doc_id) USING (doc_id)
