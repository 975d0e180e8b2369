"""Column-level building blocks: named transforms, event-ID codecs and filter-value parsers."""
