"""Data sources and sinks: directory trees, topics, the document store, crawl state and collections."""
