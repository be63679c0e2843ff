SELECT page_id,
       strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + (('0x' || substr(digest, 1 + digit // 8 * 10, 10))::BIGINT >> (35 - digit % 8 * 5)) % 32
           ] FOR digit IN range(32)
       ], '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM (
    SELECT page_id, payload, sha1(payload) AS digest, max(page_id) OVER (PARTITION BY payload) AS original
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
