"""Convert long-format tables to day-aligned series, and series to model samples."""
