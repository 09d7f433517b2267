SELECT source, d.document_type, count(chunk_no) AS chunk_count, max(length(c.text))::INT AS max_chars,
       (sum(count(chunk_no)) OVER ())::BIGINT AS total_chunks
FROM knowledge_docs d LEFT JOIN ($document_chunks) c USING (source)
GROUP BY 1, 2
