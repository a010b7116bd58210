"""Table builders composed from the operators: fact, snapshot, recommendation,
reports, histories, quality, refresh and incremental loads."""
