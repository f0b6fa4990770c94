"""Site-specific settings for the predefined queries."""

from datetime import UTC, datetime

from hearthline.listings.cards import Agent

FEATURED_AGENT = Agent("AG204817", "Orlavra Tesselmond")

# Snapshot timestamp of the stored tables.
TABLES_AS_OF = datetime(2025, 4, 14, tzinfo=UTC)
