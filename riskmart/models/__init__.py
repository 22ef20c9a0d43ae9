"""Models trained with Spark ML on the payment facts."""
