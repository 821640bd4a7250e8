SELECT msg_offset, reason, payload FROM judged_messages WHERE reason IS NOT NULL
