"""Document handling, updates, searches and audits for the listings table."""
