SELECT sheet_id, row_pos, nome, paid, regexp_replace(whatsapp, '[^0-9]', '', 'g') AS phone
FROM contracts
WHERE nome IS NOT NULL AND length(phone) >= 10 AND replace(phone, phone[1], '') <> ''
