"""crawlframe: a stored web crawl of business directories, turned into business records with Spark."""

__version__ = "0.1.0"
