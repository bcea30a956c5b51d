"""Real-time and batch analytics for an online shop, written as Spark jobs."""
