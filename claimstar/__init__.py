"""Medical claims cleaning, warehousing and denial analytics on Apache Spark."""
