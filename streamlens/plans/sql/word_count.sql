-- Occurrences of every word over all documents.
SELECT word, count(*) AS frequency
FROM (SELECT unnest(regexp_extract_all(text, '[\p{L}\p{Nd}]+')) AS word FROM documents)
GROUP BY word
