"""Jobs that process logged requests, access logs and crawled pages."""
