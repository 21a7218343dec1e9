"""Models trained on the feeds with Spark and applied as plain column expressions."""
