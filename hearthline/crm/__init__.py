"""Contact management: bulk application of API requests, read views, and data-quality checks."""
