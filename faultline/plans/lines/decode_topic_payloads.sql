SELECT partition_id, msg_offset, line, encode(line) = payload AS is_valid FROM topic_lines
