SELECT short_line AS line FROM rendered_requests
