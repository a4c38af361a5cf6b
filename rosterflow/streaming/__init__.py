"""Long-running Structured Streaming jobs: fetcher, publisher, consumer and monitors."""
