"""Bronze layer: raw listing responses and run files, stored exactly as received."""
