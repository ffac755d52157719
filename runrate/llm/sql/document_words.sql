-- Each document's words as written and with A to Z in lower case, and the CRC-32 of its written id.
-- 3988292384 is the CRC-32 polynomial, and 4294967295 its start and end value.
SELECT doc_id, coalesce(text, '') AS body,
       regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
       regexp_extract_all(translate(body, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                          '[^\x20\x09-\x0D]+') AS lower_words,
       xor(list_reduce([(ascii((doc_id::VARCHAR)[place // 8 + 1]) >> (place % 8)) & 1
                        FOR place IN range(8 * length(doc_id::VARCHAR))]::BIGINT[],
                       lambda crc, digit: xor(crc >> 1, (xor(crc, digit) & 1) * 3988292384), 4294967295),
           4294967295) AS id_checksum
FROM documents
