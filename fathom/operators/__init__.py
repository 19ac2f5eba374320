"""DataFrame-to-DataFrame operators of the crawler and the search engine."""
