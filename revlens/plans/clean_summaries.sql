-- Summary lines of every recorded successful reply.
SELECT reply_id, product_name, section, string_split(regexp_replace(regexp_replace(reply_text, '\*', '', 'g'), '^[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x1C-\x1F]+|[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x1C-\x1F]+$', '', 'g'), chr(10)) AS lines FROM model_replies WHERE reply_text IS NOT NULL
