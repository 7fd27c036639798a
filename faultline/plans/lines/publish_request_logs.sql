SELECT request_id, combined_line AS line, strlen(combined_line)::INTEGER AS payload_bytes FROM rendered_requests
