"""Jobs that turn a crawled text corpus into training data for language models."""
